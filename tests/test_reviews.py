"""Review cleaning, balanced split, word index, sequences and classifier."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.models import embedding
from quarry.plans import reviews as rv
from tests.oracle import assert_matches

SQL_CASES = [
    (rv.review_clean, rv.CLEAN_SQL),
    (rv.review_word_index, rv.WORD_INDEX_SQL),
    (rv.review_sequences, rv.SEQUENCES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_matches_expected_sql(spark, data_root, scale, query, sql):
    data_dir = f"{data_root}/{scale}"
    assert_matches(query(spark, data_dir), data_dir, sql)


def test_word_vectors_are_averaged_alike_inside_rows_and_by_a_join(spark, monkeypatch):
    docs = spark.createDataFrame([(1, ["a", "b", "a"]), (2, None), (3, []), (4, ["?"]), (5, ["?", "b"])], "review_id long, words array<string>")
    vectors = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [4.0, -1.0])], "word string, vec array<double>")
    expected = {1: [2.0, 1.0], 2: [0.0, 0.0], 3: [0.0, 0.0], 4: [0.0, 0.0], 5: [4.0, -1.0]}
    for limit in (2, 1):
        monkeypatch.setattr(embedding, "BROADCAST_WORDS", limit)
        got = embedding.document_vectors(docs, "review_id", "words", vectors, 2).collect()
        assert {r.review_id: r.docvec.toArray().tolist() for r in got} == expected


def test_balanced_split_properties(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    out = rv.review_balanced_split(spark, data_dir).toPandas()
    for label, grp in out.groupby("label"):
        grp = grp.sort_values("review_id")
        q = len(grp) // 2
        assert (grp["split"].iloc[:q] == "train").all() and (grp["split"].iloc[q:] == "test").all()
    for split, grp in out.groupby("split"):
        assert sorted(grp["position"]) == list(range(len(grp)))
    again = rv.review_balanced_split(spark, data_dir).toPandas().set_index("review_id")["position"]
    assert (out.set_index("review_id")["position"] == again).all()


def test_sequences_shape(spark, data_root):
    seqs = rv.review_sequences(spark, f"{data_root}/sf0.01")
    assert seqs.where(F.size("seq") != 380).count() == 0
    assert seqs.count() == rv.reviews(spark, f"{data_root}/sf0.01").count()


def test_embedding_classifier_quality(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    out = rv.review_embedding_classifier(spark, data_dir)
    labels = rv.review_clean(spark, data_dir).select("review_id", "label")
    acc = out.join(labels, "review_id").agg(F.avg((F.col("pred") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.75, acc


def test_sentiment_job_quality(spark, data_root):
    out = rv.review_sentiment_job(spark, f"{data_root}/sf0.01").toPandas()
    import numpy as np
    acc = (out["pred"] == out["label"]).mean()
    p = out["prob"].clip(1e-7, 1 - 1e-7)
    ll = -np.mean(out["label"] * np.log(p) + (1 - out["label"]) * np.log(1 - p))
    assert acc >= 0.75 and ll < 0.6, (acc, ll)
