"""Shards of bounded size by extendible hashing.

The directory is indexed by the leading bits of a row's hash. A bucket that
holds more than the limit is split on its next bit; the others stay as they
are. So a row's shard is the shortest prefix of its hash whose rows fit. All
prefixes are summed in one pass over small cells, and only the rows of a cell
that is still too large are looked at again with more bits.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import load
from quarry.session import ensure_checkpoint_dir

SHARD_BYTES = 64 << 20
MORE_BITS = 8
HASH_BITS = 60


def _prefix(bits: str, length: int | Column) -> Column:
    return F.substring(F.col(bits), F.lit(1), F.lit(length) if isinstance(length, int) else length)


def _directory(rows: DataFrame, limit: int, start: int, depth: int) -> DataFrame:
    """For every cell of ``depth`` bits the shortest prefix, of ``start`` bits or
    more, whose rows fit the limit; null where the cell itself is too large."""
    cells = rows.groupBy(_prefix("bits", depth).alias("cell")).agg(F.sum(F.col("n_bytes") * F.col("copies")).alias("bytes"))
    prefixes = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(start), F.lit(depth))).alias("length"))
    prefixes = prefixes.withColumn("shard", _prefix("cell", F.col("length")))
    buckets = prefixes.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"))
    return (prefixes.join(buckets, "shard").groupBy("cell")
            .agg(F.min(F.when(F.col("shard_bytes") <= limit, F.struct("length", "shard", "shard_bytes"))).alias("leaf")).checkpoint())


def shards(docs: DataFrame, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """Gives every row a shard of at most ``limit`` bytes of text.

    One row per input row: the key, ``n_bytes``, ``shard`` (the hash prefix as
    binary digits; empty while everything fits in one), ``part`` and
    ``shard_bytes``. A null text has no bytes. The hash covers key and text, so a
    repeated key is no hot spot. Rows equal in both cannot be told apart by any
    bit: if together they exceed the limit, they are dealt into parts. A row
    larger than the limit has a part of its own. An empty table gives no rows,
    and other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
    digits = F.lpad(F.bin(F.shiftrightunsigned(F.xxhash64(F.col(key), F.coalesce(F.col(text), F.lit(""))), 64 - HASH_BITS)), HASH_BITS, "0")
    rows = (docs.select(F.col(key).alias("_key"), size.alias("n_bytes"), digits.alias("bits"))
            .groupBy("_key", "n_bytes", "bits").agg(F.count(F.lit(1)).alias("copies")).checkpoint())
    total = rows.agg(F.sum(F.col("n_bytes") * F.col("copies"))).first()[0] or 0
    start, depth = 0, min(HASH_BITS, math.ceil(math.log2(total / limit + 1)) + MORE_BITS)
    left, placed = rows, []
    while True:
        directory = _directory(left, limit, start, depth)
        found = left.withColumn("cell", _prefix("bits", depth)).join(directory, "cell")
        placed.append(found.where("leaf IS NOT NULL").select("_key", "n_bytes", "copies", "leaf.shard", "leaf.shard_bytes"))
        left = found.where("leaf IS NULL").select(*rows.columns)
        if depth == HASH_BITS or directory.where("leaf IS NULL").isEmpty():
            break
        start, depth = depth + 1, min(HASH_BITS, 2 * depth)
    placed.append(left.select("_key", "n_bytes", "copies", F.col("bits").alias("shard"), F.lit(None).cast("bigint").alias("shard_bytes")))
    result = reduce(DataFrame.union, placed)
    each = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest("n_bytes", F.lit(1))))
    part = F.when(F.col("shard_bytes").isNull(), F.floor(F.col("copy") / each)).otherwise(0).cast("int")
    in_part = F.least(each, F.col("copies") - F.col("part") * each)
    return (result.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1)))
            .withColumn("part", part)
            .select(F.col("_key").alias(key), "n_bytes", "shard", "part",
                    F.coalesce("shard_bytes", in_part * F.col("n_bytes")).cast("bigint").alias("shard_bytes")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return shards(load(spark, data_dir, "documents"))
