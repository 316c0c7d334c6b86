"""Logistic regression by gradient steps on batches that are spread over the cluster.

The training rows are written once, in a folder for each batch. A step reads the
folder of one batch and every task adds up the gradient of its rows, so a step
takes a small share of the table and no row travels. A row's batch follows from
its key, and sums are the same in any order but for rounding, so neither row order nor
partitions matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import seeded_key


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _gradients(rows: DataFrame, weights: np.ndarray) -> tuple[int, float, np.ndarray]:
    """Number of rows, and the sums of their log losses and gradients."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, loss, gradient = 0, 0.0, np.zeros(len(weights))
        for batch in batches:
            if batch.num_rows:
                x, y = _matrix(batch.column("x")), batch.column("y").to_numpy(zero_copy_only=False)
                margin = x @ weights[1:] + weights[0]
                error = 1 / (1 + np.exp(-margin)) - y
                n += len(y)
                loss += float(np.sum(np.logaddexp(0, margin) - y * margin))
                gradient += np.append(error.sum(), error @ x)
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([loss]), pa.array([gradient.tolist()])], names=["n", "loss", "gradient"])

    parts = rows.select("x", "y").mapInArrow(run, "n bigint, loss double, gradient array<double>").collect()  # one row per task
    return sum(p.n for p in parts), sum(p.loss for p in parts), np.sum([p.gradient for p in parts] or [np.zeros(len(weights))], axis=0)


def logistic_descent(rows: DataFrame, key: str, features: str, label: str, path: str, batches: int = 10, passes: int = 12,
                     penalty: float = 1e-4, rate: float = 0.5, seed: int = 42) -> tuple[np.ndarray, list[float]]:
    """Bias and weights after ``passes`` through all batches, and the mean loss
    of all rows (with the penalty) after each pass.

    Each step follows the mean gradient of one batch; the rate falls with the
    passes. ``path`` is a new folder for the batches. The bias is not penalised.
    """
    (rows.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y"), F.pmod(seeded_key(seed, key), F.lit(batches)).cast("int").alias("batch"))
         .repartition("batch", F.pmod(F.xxhash64(key), F.lit(rows.sparkSession.sparkContext.defaultParallelism)))
         .write.partitionBy("batch").parquet(path))
    stored = rows.sparkSession.read.schema("x array<double>, y double, batch int").parquet(path)
    first = stored.select(F.size("x").alias("width")).first()
    weights = np.zeros(1 + (first.width if first else 0))
    shrunk = np.append(0.0, np.full(len(weights) - 1, penalty))
    losses = []
    for turn in range(passes if first else 0):
        for batch in np.random.default_rng([seed, turn]).permutation(batches):
            n, _, gradient = _gradients(stored.where(F.col("batch") == int(batch)), weights)
            if n:
                weights = weights - rate / (1 + turn / 4) * (gradient / n + shrunk * weights)
        n, loss, _ = _gradients(stored, weights)
        losses.append(loss / n + float(shrunk @ weights ** 2) / 2)
    return weights, losses


def probability(features: str, weights: np.ndarray):
    """The probability of class 1 as a column."""
    products = F.zip_with(features, F.array(*map(F.lit, weights[1:].tolist())), lambda x, w: x * w)
    return 1 / (1 + F.exp(-F.aggregate(products, F.lit(float(weights[0])), lambda total, x: total + x)))
