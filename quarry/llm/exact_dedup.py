"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A delivery is first
reduced to one entry per digest, then anti-joined with the index: the index
side is read bucket by bucket and never shuffled. What is new is appended.
Only digests and ids move; texts are hashed where they are read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import load
from quarry.session import new_output_dir

INDEX_BUCKETS = 64


def digest(text: Column | str) -> Column:
    """SHA-256 of the UTF-8 text; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256)


class DigestIndex:
    """The known texts: ``text_sha256``, ``keep_id`` and ``group_size``, one row each.

    ``path`` names the folder of the table's files; it must be reachable by all
    executors. The files are the index: a session whose catalog doesn't know
    ``name`` enters the table for the files that are there. ``buckets`` must stay the same.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = INDEX_BUCKETS):
        self.spark, self.name, self.path, self.buckets = spark, name, path, buckets

    def table(self, key_type: str = "bigint") -> DataFrame:
        """The index as it stands; an empty one if nothing was entered yet."""
        folder = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (text_sha256 STRING, keep_id {key_type}, group_size BIGINT) USING parquet "
                       f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {self.buckets} BUCKETS LOCATION '{folder}'")
        return self.spark.table(self.name)

    def add(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """Appends the texts that the index lacks, and returns the index.

        Of equal new texts the row with the largest key is entered; a text that
        is known keeps its entry. Adding the same rows again changes nothing,
        so a delivery can be repeated after a failure. Rows with a null key
        count in ``group_size`` and are entered only where no other row has
        their text.
        """
        new = (docs.select(F.col(key).alias("_id"), digest(text).alias("text_sha256"))
                   .groupBy("text_sha256")
                   .agg(F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
        known = self.table(docs.schema[key].dataType.simpleString())
        new = new.join(known.select("text_sha256").hint("merge"), "text_sha256", "left_anti")
        (new.repartition(self.buckets, "text_sha256").write
            .bucketBy(self.buckets, "text_sha256").sortBy("text_sha256")
            .mode("append").saveAsTable(self.name))
        return self.spark.table(self.name)


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the shared folder."""
    return DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}", new_output_dir(spark, "text_digests"))


def exact_duplicates(docs: DataFrame, index: DigestIndex, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Enters the rows in the index and says for each which row stays.

    One row per input row: the key, ``keep_id``, ``group_size`` (rows with that
    text when it was entered), ``kept`` and ``text_sha256``. Rows that repeat a
    key together with its text share their decision. An empty table gives no
    rows. Other columns of ``docs`` are not read.
    """
    entries = index.add(docs, key, text)
    rows = docs.select(F.col(key), digest(text).alias("text_sha256"))
    return (rows.join(entries, "text_sha256")
                .select(key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    gone = (exact_duplicates(docs, index, key, text).where(~F.col("kept"))
            .select(F.col(key).alias("gone_key"), F.col("text_sha256").alias("gone_text")).distinct())
    return docs.join(gone, docs[key].eqNullSafe(gone["gone_key"]) & (digest(docs[text]) == gone["gone_text"]), "left_anti")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays: the one with the largest id."""
    return exact_duplicates(load(spark, data_dir, "documents"), new_index(spark))


DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
