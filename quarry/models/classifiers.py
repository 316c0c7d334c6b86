"""Fifteen classifier families behind one fold-scoring interface.

Every family is trained by a distributed fit: MLlib estimators, the
moment-based Gaussian models, blocked nearest neighbours, and mini-batch
gradient descent on shards averaged by Spark, also for the network and, on
random Fourier features, for the radial kernel. Input is a table with ``pid``,
``x`` (array<double> features), ``label`` (0/1) and a fold column; output is
accuracy per held-out fold.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.models import generative, knn, networks, selection

FAMILIES = ["linear_svm", "quadratic_discriminant", "decision_tree", "gaussian_nb", "random_forest",
            "extra_trees", "gradient_boosting", "mlp", "knn_20", "logistic_regression",
            "linear_discriminant", "bagging", "sgd_logistic", "kernel_svm", "linear_kernel_svm"]
KERNEL_FEATURES = 300


def mllib_estimator(name: str, seed: int = 2, **params):
    """MLlib estimator for a family name, reading ``features``/``label``."""
    common = {"featuresCol": "features", "labelCol": "label_d"}
    if name == "decision_tree":
        return DecisionTreeClassifier(seed=seed, **common, **params)
    if name == "random_forest":
        return RandomForestClassifier(seed=seed, **{"numTrees": 100, "maxDepth": 8, **params}, **common)
    if name == "extra_trees":
        return RandomForestClassifier(seed=seed, **{"numTrees": 100, "maxDepth": 8, "bootstrap": False,
                                                    "featureSubsetStrategy": "sqrt", **params}, **common)
    if name == "bagging":
        return RandomForestClassifier(seed=seed, **{"numTrees": 10, "maxDepth": 10,
                                                    "featureSubsetStrategy": "all", **params}, **common)
    if name == "gradient_boosting":
        return GBTClassifier(seed=seed, **{"maxIter": 50, "maxDepth": 3, **params}, **common)
    raise KeyError(name)


def _vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("x")).withColumn("label_d", F.col("label").cast("double"))


def sgd_logistic_fit(train: DataFrame, dim: int, rounds: int = 4, passes: int = 5, rate: float = 0.2,
                     alpha: float = 1e-4, batch: int = 8, shard_rows: int = 4096, seed: int = 0) -> np.ndarray:
    """Logistic regression by mini-batch descent. Rows are dealt into shards of
    about ``shard_rows`` by a hash of ``pid``. In each round every shard descends
    from the current weights, and Spark averages the results by rows. The model
    depends on the rows only, not on how they are partitioned."""
    shards = train.count() // shard_rows + 1
    placed = train.select("pid", "x", "label", F.pmod(F.xxhash64("pid"), F.lit(shards)).alias("shard")).repartition("shard").cache()

    def descend(start: np.ndarray, turn: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def run(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("pid")
            x = np.column_stack((np.ones(len(rows)), np.stack(rows["x"].to_numpy()).astype(float)))
            y = rows["label"].to_numpy().astype(float)
            w = start.copy()
            decay = np.full(dim + 1, alpha)
            decay[0] = 0.0
            rng = np.random.default_rng([seed, turn])
            for _ in range(passes):
                order = rng.permutation(len(y))
                for first in range(0, len(y), batch):
                    some = order[first:first + batch]
                    chance = 1.0 / (1.0 + np.exp(-np.clip(x[some] @ w, -35.0, 35.0)))
                    w -= rate * (x[some].T @ (chance - y[some]) / len(some) + decay * w)
            return pd.DataFrame({"n": [float(len(y))], "w": [w]})
        return run

    w = np.zeros(dim + 1)
    for turn in range(rounds):
        found = placed.groupBy("shard").applyInPandas(descend(w, turn), "n double, w array<double>")
        w = found.agg(Summarizer.mean(array_to_vector("w"), F.col("n"))).first()[0].toArray()
    placed.unpersist()
    return w


def _accuracy_sgd(data: DataFrame, fold: int, dim: int) -> float:
    w = sgd_logistic_fit(data.where(F.col("fold") != fold), dim)
    z = F.lit(float(w[0])) + F.aggregate(
        F.zip_with("x", F.array(*[F.lit(float(v)) for v in w[1:]]), lambda a, b: a * b),
        F.lit(0.0), lambda acc, v: acc + v)
    pred = F.when(z >= 0, 1).otherwise(0)
    return float(data.where(F.col("fold") == fold).agg(F.avg((pred == F.col("label")).cast("double"))).first()[0])


def _fold_accuracy_knn(data: DataFrame, k: int) -> list[tuple[int, float]]:
    lists = knn.neighbour_lists(data, data, k, "pid", "x", "label", "fold", groups="other")
    labels = lists.select("label", F.col("group").alias("held_out"), F.col("near.label").alias("labels"))
    votes = knn.vote_curve(labels, k, [0, 1], keys=["label", "held_out"]).where(F.col("k") == k)
    rows = votes.groupBy("held_out").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).collect()
    return sorted((r["held_out"], float(r["a"])) for r in rows)


def random_fourier_features(dim: int, n_features: int, gamma: float, seed: int) -> Callable[[np.ndarray], np.ndarray]:
    """Seeded random Fourier features sqrt(2) cos(W x + b) of unit variance, whose
    mean product approximates a radial kernel exp(-gamma |x - y|^2)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2 * gamma), size=(dim, n_features))
    b = rng.uniform(0, 2 * math.pi, size=n_features)
    return lambda x: math.sqrt(2) * np.cos(x @ w + b)


def _fold_accuracy_descent(packed: DataFrame, folds: list[int], dim: int, family: str) -> list[float]:
    """Fold accuracies of a family in DESCENT. The models of all folds descend side by side on the same packed rows."""
    hidden, options = DESCENT[family]
    prepare, width = None, dim
    if family == "kernel_svm":
        prepare, width = random_fourier_features(dim, KERNEL_FEATURES, 1.0 / dim, seed=5), KERNEL_FEATURES
    models = [networks.Model(hidden, "fold", f) for f in folds]
    weights = networks.train(packed, models, width, 2, prepare=prepare, **options)
    return [test for _, test in networks.accuracies(packed, models, weights, 2, prepare)]


GAUSSIAN = ("gaussian_nb", "linear_discriminant", "quadratic_discriminant")
DESCENT = {"mlp": ((16,), {}), "logistic_regression": ((), {"penalty": 0.02}),
           "linear_svm": ((), {"penalty": 0.01, "margin": True}), "linear_kernel_svm": ((), {"penalty": 0.1, "margin": True}),
           "kernel_svm": ((), {"penalty": 0.01, "margin": True})}
"""Hidden layers and training options. The logistic penalty counts for half, as each of the two classes has weights."""


def leaderboard(data: DataFrame, folds: list[int], dim: int, families: list[str] = FAMILIES,
                workers: int = 8) -> DataFrame:
    """Mean and population deviation of fold accuracy per family, best first.

    The three Gaussian families share one moment pass. The other fits of every
    family go through one pool of driver threads, so the small jobs overlap on
    the cluster. Trees are fitted fold by fold on rows that are dealt evenly
    over the cores; families in DESCENT train the models of all folds at once."""
    spark = data.sparkSession
    accs: dict[str, list[float]] = {}
    if any(f in GAUSSIAN for f in families):
        scores = generative.fold_scores(data, "x", "label", "fold", dim, folds).collect()
        for r in scores:
            accs.setdefault(r["model"], []).append(float(r["accuracy"]))
    vec = selection.spread(_vectors(data))
    packed = networks.shards(data, "pid", "x", "label", ["fold"]) if any(f in DESCENT for f in families) else None

    def run(job: tuple[str, int | None]) -> list[float]:
        fam, f = job
        if fam == "knn_20":
            return [a for _, a in _fold_accuracy_knn(data, 20)]
        if fam in DESCENT:
            return _fold_accuracy_descent(packed, folds, dim, fam)
        if fam == "sgd_logistic":
            return [_accuracy_sgd(vec, f, dim)]
        model = mllib_estimator(fam).fit(vec.where(F.col("fold") != f))
        return [float(model.transform(vec.where(F.col("fold") == f))
                      .agg(F.avg((F.col("prediction") == F.col("label_d")).cast("double"))).first()[0])]

    jobs = [(fam, f) for fam in families if fam not in GAUSSIAN
            for f in ([None] if fam in DESCENT or fam == "knn_20" else folds)]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for (fam, _), found in zip(jobs, pool.map(run, jobs)):
            accs.setdefault(fam, []).extend(found)
    vec.unpersist()
    rows = []
    for fam in families:
        a = np.array(accs[fam])
        rows.append((fam, float(a.mean()), float(a.std())))
    return spark.createDataFrame(rows, "algorithm string, mean_accuracy double, std_accuracy double") \
        .orderBy(F.desc("mean_accuracy"))
