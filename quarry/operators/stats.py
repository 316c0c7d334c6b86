"""Group statistics behind exploratory charts: describe tables, box plots,
kernel densities, target rates with bootstrap intervals, quantiles.

Rows are first counted per (group, value), on both sides of the shuffle, so a
large group costs as much as its distinct values. Exact quartiles sort only the
ranges of values that they lie in; ``approx_quartiles`` sorts nothing.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.joins import broadcast_if_small
from quarry.operators.ordering import range_number
from quarry.session import ensure_checkpoint_dir

QUARTILES = [0.25, 0.5, 0.75]
#: Ranges of values for exact quartiles; no task sorts much more than one of them.
VALUE_BUCKETS = 256


def _same_group(a: DataFrame, b: DataFrame, keys: list[str]):
    return reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[k]) for k in keys])


def value_counts(df: DataFrame, by: list[str], col: str) -> DataFrame:
    """One row per group and distinct value: the value ``_v`` and its count ``_c``."""
    ensure_checkpoint_dir(df.sparkSession)
    return (df.where(F.col(col).isNotNull()).groupBy(*by, F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))).checkpoint()


def quartiles(counts: DataFrame, by: list[str], n_buckets: int = VALUE_BUCKETS) -> DataFrame:
    """The group, its count ``n`` and its interpolated ``q1``, ``median`` and ``q3``.

    Values are cut into ranges that hold about equally many of the rows of
    ``counts``. Their sums tell in which range of a group a quartile lies, so only
    those ranges are sorted, each by itself, however large a group is.
    """
    value = F.col("_v").cast("double")
    bounds = counts.select(value.alias("_v")).approxQuantile("_v", [i / n_buckets for i in range(1, n_buckets)], 1 / (4 * n_buckets))
    ranged = counts.withColumn("_range", range_number(value, sorted(set(bounds))))
    sums = ranged.groupBy(*by, "_range").agg(F.sum("_c").alias("_in"))
    group = Window.partitionBy(*by)
    before = F.sum("_in").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_in")
    sums = sums.withColumns({"_before": before, "n": F.sum("_in").over(group)})
    places = [(F.col("n") - 1) * F.lit(share) for share in QUARTILES]
    inside = [(place >= F.col("_before")) & (place < F.col("_before") + F.col("_in")) for x in places for place in (F.floor(x), F.ceil(x))]
    asked = broadcast_if_small(sums.where(reduce(lambda x, y: x | y, inside)))
    chosen = ranged.join(asked, _same_group(ranged, asked, [*by, "_range"])).select(ranged["*"], "_before", "n")
    upto = F.col("_before") + F.sum("_c").over(Window.partitionBy(*by, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))

    def at(place):
        return F.min(F.when(F.col("_upto") > place, F.col("_v"))).cast("double")

    return chosen.withColumn("_upto", upto).groupBy(*by, "n").agg(*(
        (at(F.floor(x)) + (at(F.ceil(x)) - at(F.floor(x))) * (x - F.floor(x))).alias(name) for name, x in zip(("q1", "median", "q3"), places)))


def group_describe(df: DataFrame, by: list[str], col: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of
    the non-null values per group."""
    found = quartiles(value_counts(df, by, col), by)
    sums = df.where(F.col(col).isNotNull()).groupBy(*by).agg(
        F.avg(col).alias("mean"), F.stddev_samp(col).alias("std"), F.min(col).alias("min"), F.max(col).alias("max"))
    return found.join(sums, _same_group(found, sums, by)).select(
        *(found[k] for k in by), "n", "mean", "std", "min", "q1", "median", "q3", "max")


def box_stats(df: DataFrame, by: list[str], col: str) -> DataFrame:
    """Quartiles, whiskers at the most extreme values within 1.5 IQR of the
    box, and the number of values beyond them, per group. Rows without a
    group are left out."""
    counts = value_counts(df.dropna(subset=by), by, col)
    iqr = F.col("q3") - F.col("q1")
    below = F.col("_v") < F.col("q1") - 1.5 * iqr
    above = F.col("_v") > F.col("q3") + 1.5 * iqr
    return counts.join(broadcast_if_small(quartiles(counts, by)), by).groupBy(*by, "n", "q1", "median", "q3").agg(
        F.min(F.when(~below, F.col("_v"))).alias("low"),
        F.max(F.when(~above, F.col("_v"))).alias("high"),
        F.sum(F.when(below | above, F.col("_c")).otherwise(0)).alias("outliers"))


def group_density(df: DataFrame, by: list[str], col: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced points
    over the group's range, with Scott's bandwidth sd * n^(-1/5). Groups with
    fewer than two values or zero deviation give no rows."""
    v = F.col(col)
    vals = df.where(v.isNotNull()).select(*by, v.alias("_a"))
    stats = (vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_a").alias("_sd"),
                                   F.min("_a").alias("_lo"), F.max("_a").alias("_hi"))
                 .where((F.col("_n") >= 2) & (F.col("_sd") > 0))
                 .withColumn("_h", F.col("_sd") * F.pow(F.col("_n"), F.lit(-0.2))))
    distinct = vals.groupBy(*by, "_a").agg(F.count(F.lit(1)).alias("_w"))
    grid = stats.select(*by, "_n", "_h", "_lo", "_hi",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    grid = grid.withColumn("x", F.col("_lo") + F.col("i") * (F.col("_hi") - F.col("_lo")) / (points - 1))
    z = (F.col("x") - F.col("_a")) / F.col("_h")
    kernel = F.col("_w") * F.exp(-0.5 * z * z) / F.lit(float(np.sqrt(2 * np.pi)))
    return (distinct.join(broadcast_if_small(grid), on=by)
                .groupBy(*by, "i", "x", "_n", "_h").agg(F.sum(kernel).alias("_s"))
                .select(*by, F.col("i").cast("int").alias("i"), "x",
                        (F.col("_s") / (F.col("_n") * F.col("_h"))).alias("density")))


def target_rates(df: DataFrame, target: str, levels: list[list[str]]) -> DataFrame:
    """Mean of a 0/1 target and row count for several nested groupings in
    one scan; ``level`` numbers the groupings from 1 and unused keys are null."""
    dims = []
    for lv in levels:
        for c in lv:
            if c not in dims:
                dims.append(c)
    sets = [[F.col(c) for c in lv] for lv in levels]
    gid = F.grouping_id(*[F.col(c) for c in dims]).alias("_gid")
    agg = df.groupingSets(sets, *[F.col(c) for c in dims]).agg(
        F.count(F.lit(1)).alias("n"), F.avg(target).alias("rate"), gid)
    level = None
    for i, lv in enumerate(levels, start=1):
        bits = sum(1 << (len(dims) - 1 - j) for j, c in enumerate(dims) if c not in lv)
        cond = F.col("_gid") == bits
        level = F.when(cond, F.lit(i)) if level is None else level.when(cond, F.lit(i))
    return agg.select(level.alias("level"), *dims, "n", "rate")


def rate_bootstrap(df: DataFrame, by: list[str], target: str, n_boot: int = 2000,
                   seed: int = 0, alpha: float = 0.05) -> DataFrame:
    """Rate of a 0/1 target per group with a percentile bootstrap interval.

    Resampling n rows of a 0/1 column with replacement gives a success count
    that is Binomial(n, rate), so each group's resamples are drawn from its
    (n, successes) pair: the rows are aggregated once and the bootstrap runs
    per group on one small row, whatever the group's size. Draws are seeded
    per group, so the same seed gives the same bounds.
    """
    counts = df.where(F.col(target).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(target).cast("long")).alias("_s"))
    key_fields = [f for f in df.schema.fields if f.name in by]
    schema = T.StructType(key_fields + [
        T.StructField("n", T.LongType()), T.StructField("rate", T.DoubleType()),
        T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            n, s = int(r["n"]), int(r["_s"])
            rate = s / n
            key = "|".join(str(r[k]) for k in by)
            rng = np.random.default_rng([seed, zlib.crc32(key.encode())])
            draws = rng.binomial(n, rate, size=n_boot) / n
            lo, hi = np.percentile(draws, [100 * alpha / 2, 100 * (1 - alpha / 2)])
            if s in (0, n):
                lo = hi = rate
            out.append([r[k] for k in by] + [n, rate, float(min(lo, rate)), float(max(hi, rate))])
        return pd.DataFrame(out, columns=by + ["n", "rate", "lo", "hi"])

    return counts.groupBy(*by).applyInPandas(run, schema)


def approx_quartiles(df: DataFrame, by: list[str], col: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles per group from a bounded-memory sketch; each returned value
    occurs in the data and its rank is within n / accuracy of the target."""
    v = F.col(col)
    q = F.percentile_approx(v, F.array(*[F.lit(p) for p in QUARTILES]), accuracy)
    return (df.where(v.isNotNull()).groupBy(*by)
              .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
              .select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3")))
