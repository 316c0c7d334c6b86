"""The whole corpus pipeline, and its stages on rows that are hard to handle.
Texts are made up for the tests."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

import corpus_pipeline
from quarry.llm import decontaminate, exact_dedup, language_id, near_dedup
from quarry.session import new_output_dir

CLASHES = ["_gone", "_digest", "_text", "_bad", "_source", "score", "lang_pred", "items", "covered", "text_sha256", "gone_key", "gone_text"]


def test_ordinary_sentences_stay(spark, data_root):
    model_rows = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    draw = random.Random(8)
    kept = ["The quick brown fox jumps over the lazy dog.", "Merci beaucoup pour votre aide.", "Hello world", "OK",
            "We arrived at the station last night and it was still raining when the train left. " * 5,
            "Vielen Dank für Ihre Hilfe. Die Kinder spielen im Garten, während ihre Mutter das Abendessen zubereitet. " * 4]
    gone = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=600)), "Большое спасибо за вашу помощь, мы приехали вчера вечером. " * 6, "12 34", None]
    rows = spark.createDataFrame([(-i, x, None) for i, x in enumerate(kept + gone, 1)], "doc_id long, text string, lang string")
    left = language_id.drop_undetermined(model_rows.union(rows)).where("doc_id < 0").collect()
    assert {r.text for r in left} == set(kept)


def test_index_outlasts_the_catalog(spark):
    path = new_output_dir(spark, "lasting")
    texts = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    exact_dedup.DigestIndex(spark, "lasting_digests", path).add(texts((1, "a"), (2, "b")))
    spark.sql("DROP TABLE lasting_digests")  # as in a new session; the files stay
    index = exact_dedup.DigestIndex(spark, "lasting_digests", path)
    found = {r.doc_id: r.keep_id for r in exact_dedup.exact_duplicates(texts((3, "b"), (4, "c")), index).collect()}
    assert found == {3: 2, 4: 4} and index.table().count() == 3
    spark.sql("DROP TABLE lasting_digests")


def test_benchmark_is_compiled_in_linear_time():
    words = ["w%x" % x for x in np.random.default_rng(1).integers(0, 1 << 30, 300_000)]
    began = time.process_time()
    made = decontaminate.Benchmark([(str(i), " ".join(words[i:i + 1000])) for i in range(0, len(words), 1000)])
    assert time.process_time() - began < 60 and len(made.tables[0].at) == 300 * 991
