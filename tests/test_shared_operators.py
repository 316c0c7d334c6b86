"""Encoders, numbering, group statistics, readers and classifiers on small made-up rows."""

from __future__ import annotations

import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.models import classifiers
from quarry.operators import profile, split, stats
from quarry.operators.ordering import row_index
from quarry.sources import tables


def test_texts_are_numbered_in_order(spark):
    texts = ["", "a", "aaaaaaa", "aaaaaab", "b", "é", "日本", "zz", "Z", " "] * 3
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "t string, i long")
    rows = row_index(df, ["t", "i"], n_buckets=5).collect()
    assert [(r.t, r.i) for r in sorted(rows, key=lambda r: r.row_index)] == sorted((t, i) for i, t in enumerate(texts))


def test_group_statistics(spark):
    groups = {"a": [1.0, 1.0, 2.0, 50.0, 3.0, 3.0], None: [4.0, 6.0], "one": [5.0]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]], "g string, v double")
    for r in stats.group_describe(df, ["g"], "v").collect():
        values = groups[r.g]
        assert (r.n, r.min, r.max) == (len(values), min(values), max(values))
        assert r.mean == pytest.approx(np.mean(values))
        assert [r.q1, r.median, r.q3] == pytest.approx(np.percentile(values, [25, 50, 75]))
        assert r.std == (pytest.approx(statistics.stdev(values)) if len(values) > 1 else None)
    boxes = {r.g: r for r in stats.box_stats(df, ["g"], "v").collect()}
    assert set(boxes) == {"a", "one"}
    assert (boxes["a"].low, boxes["a"].high, boxes["a"].outliers) == (1.0, 3.0, 1)


def test_quartiles_of_a_large_group_are_exact_and_spread(spark):
    rows = spark.range(300_000).select(F.when(F.col("id") % 100 == 0, None).when(F.col("id") % 10 == 1, "small").otherwise("large").alias("g"),
                                       (F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / 1000).alias("v"))
    counts = stats.value_counts(rows, ["g"], "v")
    found = {r.g: (r.n, r.q1, r.median, r.q3) for r in stats.quartiles(counts, ["g"]).collect()}
    values = rows.toPandas()
    for name, group in ((None, values[values.g.isna()]), *values.groupby("g")):
        assert found[name] == pytest.approx((len(group), *np.quantile(group.v, [0.25, 0.5, 0.75])))


def test_counts_of_several_groupings(spark):
    df = spark.createDataFrame([("x", 1), ("x", None), ("y", 1)], "a string, b int")
    rows = profile.group_counts(df, [["a"], ["b", "a"]]).collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, [
        ("a", "x", None, 2), ("a", "y", None, 1), ("b,a", "1", "x", 1), ("b,a", None, "x", 1), ("b,a", "1", "y", 1)]))


@pytest.fixture(scope="module")
def two_classes(spark):
    rng = np.random.default_rng(4)
    rows = [(i, i % 2, rng.normal(1.5 * (i % 2), 1.0, 4).tolist()) for i in range(240)]
    df = spark.createDataFrame(rows, "pid long, label int, x array<double>")
    return split.kfold(df, "pid", 2, by=["label"]).cache()


def test_every_classifier_family_learns(two_classes):
    board = {r.algorithm: r.mean_accuracy for r in classifiers.leaderboard(two_classes, [0, 1], 4).collect()}
    assert set(board) == set(classifiers.FAMILIES)
    assert min(board.values()) > 0.8, board


def test_descent_does_not_depend_on_partitions(two_classes):
    few, many = (classifiers.sgd_logistic_fit(two_classes.repartition(n), 4, shard_rows=100) for n in (2, 8))
    assert few == pytest.approx(many)
