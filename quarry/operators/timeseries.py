"""Hourly series: full grids, date splits, gap repair and lag windows.

Every window here is partitioned by the series key (station, and split when
present), so each series is sorted inside one task and no window ever runs
over the whole table in a single partition. Frames only reach backwards:
"next valid value" is a backwards frame over the series sorted descending,
which avoids frames that run to the end of the partition and are
re-evaluated for every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Train and test periods of the hourly forecast: train is 1 October to
# 30 November 2018, test is from 1 December 2018; earlier hours are dropped.
FORECAST_SPLITS = [
    ("train", dt.datetime(2018, 10, 1, tzinfo=dt.timezone.utc), dt.datetime(2018, 12, 1, tzinfo=dt.timezone.utc)),
    ("test", dt.datetime(2018, 12, 1, tzinfo=dt.timezone.utc), None),
]


def hourly_grid(readings: DataFrame, keys: list[str], ts: str = "ts") -> DataFrame:
    """One row per hour from each series' first to its last hour.

    The grid per series is generated from two numbers (first and last hour),
    so only the series' bounds are aggregated; the readings are then joined
    onto the grid on (keys, ts).
    """
    bounds = readings.groupBy(*keys).agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    grid = bounds.select(*keys, F.explode(
        F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias(ts))
    return grid.join(readings, on=keys + [ts], how="left")


def split_by_time(df: DataFrame, ts: str, splits=FORECAST_SPLITS, name: str = "split") -> DataFrame:
    """Label each row with the half-open period it falls in; rows in no
    period are dropped. The comparison is on the typed timestamp, so the
    filter reaches the scan."""
    label = None
    keep = None
    for split, lo, hi in splits:
        cond = F.col(ts) >= F.lit(lo)
        if hi is not None:
            cond = cond & (F.col(ts) < F.lit(hi))
        label = F.when(cond, F.lit(split)) if label is None else label.when(cond, F.lit(split))
        keep = cond if keep is None else keep | cond
    return df.where(keep).withColumn(name, label)


def fill_gaps(df: DataFrame, keys: list[str], ts: str, col: str,
              method: str = "halving") -> DataFrame:
    """Repair runs of nulls between two valid values, per series in time order.

    ``halving``: the m-th missing point of a gap between a and b becomes
    b + (a - b) * 0.5**m, the mean of the previous (already repaired) point
    and the next valid one. ``midpoint``: every point becomes (a + b) / 2.
    Gaps at either end of a series stay null. Adds ``repaired``.
    """
    if method not in ("halving", "midpoint"):
        raise ValueError(f"unknown method {method!r}")
    asc = Window.partitionBy(*keys).orderBy(F.col(ts).asc()).rowsBetween(Window.unboundedPreceding, 0)
    desc = Window.partitionBy(*keys).orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding, 0)
    rn = Window.partitionBy(*keys).orderBy(F.col(ts).asc())
    v = F.col(col)
    out = (df.withColumn("_rn", F.row_number().over(rn))
             .withColumn("_prev", F.last(v, ignorenulls=True).over(asc))
             .withColumn("_prev_rn", F.last(F.when(v.isNotNull(), F.col("_rn")), ignorenulls=True).over(asc))
             .withColumn("_next", F.last(v, ignorenulls=True).over(desc)))
    inside = v.isNull() & F.col("_prev").isNotNull() & F.col("_next").isNotNull()
    if method == "halving":
        m = F.col("_rn") - F.col("_prev_rn")
        filled = F.col("_next") + (F.col("_prev") - F.col("_next")) * F.pow(F.lit(0.5), m)
    else:
        filled = (F.col("_prev") + F.col("_next")) / 2.0
    return (out.withColumn("repaired", inside)
               .withColumn(col, F.when(inside, filled).otherwise(v))
               .drop("_rn", "_prev", "_prev_rn", "_next"))


def lag_windows(df: DataFrame, keys: list[str], ts: str, col: str, period: int = 6) -> DataFrame:
    """Supervised windows: ``period`` consecutive values, oldest first as
    x0.., predict the next one, y. Stride 1; windows with a null are dropped.
    The series must be on a full grid so that consecutive rows are
    consecutive hours (see :func:`hourly_grid`)."""
    w = Window.partitionBy(*keys).orderBy(ts)
    xs = [F.lag(col, period - m).over(w).alias(f"x{m}") for m in range(period)]
    out = df.select(*keys, ts, *xs, F.col(col).alias("y"))
    return out.dropna(subset=[f"x{m}" for m in range(period)] + ["y"])
