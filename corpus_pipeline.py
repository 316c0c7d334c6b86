"""From raw documents to token ids: the stages of a training-corpus build.

Each stage takes the documents that the one before it kept. Its result is
written as Parquet before the next stage reads it, so no stage is computed
twice and a lost executor costs the tasks of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import bpe, decontaminate, exact_dedup, language_id, near_dedup
from quarry.llm.texts import load
from quarry.session import new_output_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in none of the corpus languages, and those without a letter."""
    return language_id.drop_undetermined(docs)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the row with the largest id of each text."""
    return exact_dedup.drop_exact_duplicates(docs, exact_dedup.new_index(spark))


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group.
    Documents that share 80 percent of their five-word shingles count as copies."""
    return near_dedup.drop_near_duplicates(docs, percent=80)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, load(spark, data_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces each text by its token ids."""
    return bpe.encode_documents(docs, bpe.vocabulary_path())


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_equal_texts),
    ("near duplicates", one_of_similar_texts),
    ("benchmark passages", free_of_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
