"""Gradient steps on batches of a distributed table."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quarry.models.logistic import logistic_descent, probability


def test_partitions_and_order_do_not_matter(spark, tmp_path):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(400, 3))
    y = (x @ [1.0, -2.0, 0.0] + draw.normal(size=400) > 0.5).astype(int)
    rows = [(i, a.tolist(), int(b)) for i, (a, b) in enumerate(zip(x, y))]
    few, many = (logistic_descent(spark.createDataFrame(r, "id long, x array<double>, y int").repartition(n), "id", "x", "y", f"{tmp_path}/{n}", passes=3)
                 for n, r in ((2, rows), (8, rows[::-1])))
    assert few[0] == pytest.approx(many[0], abs=1e-9) and few[1] == pytest.approx(many[1], abs=1e-9)
    assert few[1] == sorted(few[1], reverse=True) and len(few[1]) == 3
    margin = few[0][0] + x[7] @ few[0][1:]
    found = spark.createDataFrame(rows[7:8], "id long, x array<double>, y int").select(probability("x", few[0]).alias("p")).first().p
    assert found == pytest.approx(1 / (1 + math.exp(-margin)))


def test_no_rows(spark, tmp_path):
    weights, losses = logistic_descent(spark.createDataFrame([], "id long, x array<double>, y int"), "id", "x", "y", f"{tmp_path}/none")
    assert weights.tolist() == [0.0] and losses == []
