"""Dense row numbering and seeded orderings without a global window.

``row_number()`` over a window with no partition key pulls the whole table
into one task. Instead, rows are cut into buckets of contiguous key ranges
(bounds from an approximate quantile pass), counted per bucket, and numbered
inside each bucket plus the bucket's cumulative offset. Every bucket holds
about n / n_buckets rows whatever the data's skew on other columns, and the
bucket bounds are computed once, so the count pass and the numbering pass
agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.joins import broadcast_if_small


def seeded_key(seed: int, *cols: str) -> Column:
    """A reproducible pseudo-random 64-bit key per row, a function of the
    seed and the given columns only."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def _range_key(df: DataFrame, col: str) -> Column:
    """A double that never falls as the column rises: the number itself, or
    the first six bytes of a text."""
    if isinstance(df.schema[col].dataType, T.StringType):
        return F.conv(F.rpad(F.hex(F.col(col)), 12, "0"), 16, 10).cast("double")
    return F.col(col).cast("double")


def range_number(value: Column, bounds: list[float]) -> Column:
    """How many of the sorted bounds are at or below the value, by binary
    search; 0 for null."""
    if not bounds:
        return F.lit(0)
    table = F.array(*[F.lit(float(b)) for b in bounds])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) <= value, at + step).otherwise(at))


def _default_buckets(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    return max(8, 2 * parts)


def row_index(df: DataFrame, order_by: list[str], by: list[str] | None = None,
              name: str = "row_index", total_name: str | None = None,
              n_buckets: int | None = None) -> DataFrame:
    """Add a dense 0-based row number in ``order_by`` order, restarting in
    each ``by`` group. The first ``order_by`` column must be a number or a
    text; the rest break its ties. With ``total_name``, also add the group's row count.
    """
    by = list(by or [])
    first = order_by[0]
    n_buckets = n_buckets or _default_buckets(df)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    key = _range_key(df, first)
    raw = (df.select(key.alias("_key")).dropna().approxQuantile("_key", probs, 1.0 / (4 * n_buckets))
           if probs else [])
    bucketed = df.withColumn("_bucket", range_number(key, sorted(set(raw))))
    counts = bucketed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = counts.select(*by, "_bucket",
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_cnt").over(whole).alias("_total"))
    offsets = broadcast_if_small(offsets)
    keys = by + ["_bucket"]
    cond = reduce(lambda a, b: a & b,
                  [bucketed[k].eqNullSafe(offsets[k]) for k in keys])
    joined = bucketed.join(offsets, on=cond, how="inner").select(
        bucketed["*"], offsets["_offset"], offsets["_total"])
    within = Window.partitionBy(*[joined[k] for k in keys]).orderBy(*[F.col(c) for c in order_by])
    out = joined.withColumn(name, (F.row_number().over(within) - 1 + F.col("_offset")).cast("long"))
    if total_name:
        out = out.withColumn(total_name, F.col("_total").cast("long"))
    return out.drop("_bucket", "_offset", "_total")


def shuffle_positions(df: DataFrame, key: str, seed: int, by: list[str] | None = None,
                      name: str = "position") -> DataFrame:
    """A seeded random permutation, numbered 0.. within each ``by`` group.
    Depends only on the seed and the key, not on partitioning."""
    return row_index(df.withColumn("_h", seeded_key(seed, key)), ["_h", key], by=by,
                     name=name).drop("_h")


def rows_at(df: DataFrame, order_by: list[str], positions: list[int] | None = None,
            start: int | None = None, stop: int | None = None) -> DataFrame:
    """Rows by 0-based position in ``order_by`` order: a list of positions,
    or the half-open range [start, stop)."""
    numbered = row_index(df, order_by, name="_pos")
    if positions is not None:
        cond = F.col("_pos").isin(positions)
    else:
        cond = F.lit(True)
        if start is not None:
            cond = cond & (F.col("_pos") >= start)
        if stop is not None:
            cond = cond & (F.col("_pos") < stop)
    return numbered.where(cond).drop("_pos")
