"""Gaussian class-conditional classifiers: naive Bayes, linear and
quadratic discriminant analysis, fitted per fold from one moment pass.

Per (fold, class) the count, the feature sums and the sums of outer
products are accumulated with NumPy inside each partition, then summed by
Spark (one small row per partition, fold and class, exploded to (position,
value) and aggregated). A model for held-out fold f sums the moments of the
other folds, so every fold's three models come from a single read of the
data. The d x d parameter sets are model-sized and travel to the scoring
tasks as a broadcast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODELS = ["gaussian_nb", "linear_discriminant", "quadratic_discriminant"]


def class_moments(df: DataFrame, vec_col: str, label_col: str, fold_col: str, dim: int) -> dict:
    """{(fold, class): (n, sum x, sum x x^T)} summed over the whole table."""
    width = 1 + dim + dim * dim
    schema = T.StructType([T.StructField("fold", T.IntegerType()), T.StructField("label", T.IntegerType()),
                           T.StructField("m", T.ArrayType(T.DoubleType()))])

    def partial(batches):
        acc: dict[tuple[int, int], np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["v"].to_numpy()).astype(float)
            for (f, y), idx in pdf.groupby(["f", "y"]).indices.items():
                xs = x[idx]
                vec = np.concatenate([[len(idx)], xs.sum(0), (xs.T @ xs).ravel()])
                key = (int(f), int(y))
                acc[key] = acc.get(key, 0) + vec
        if acc:
            yield pd.DataFrame({"fold": [k[0] for k in acc], "label": [k[1] for k in acc],
                                "m": [v.tolist() for v in acc.values()]})

    parts = df.select(F.col(vec_col).alias("v"), F.col(label_col).alias("y"),
                      F.col(fold_col).alias("f")).mapInPandas(partial, schema)
    summed = (parts.select("fold", "label", F.posexplode("m").alias("pos", "val"))
                   .groupBy("fold", "label", "pos").agg(F.sum("val").alias("val")))
    out: dict[tuple[int, int], np.ndarray] = {}
    for r in summed.collect():
        key = (r["fold"], r["label"])
        if key not in out:
            out[key] = np.zeros(width)
        out[key][r["pos"]] = r["val"]
    return {k: (v[0], v[1:1 + dim], v[1 + dim:].reshape(dim, dim)) for k, v in out.items()}


def fit_models(moments: dict, held_out: int, dim: int, qda_reg: float = 0.5,
               var_smoothing: float = 1e-9) -> dict:
    """Parameters of the three models fitted on every fold but ``held_out``."""
    classes = sorted({c for (_, c) in moments})
    stats = {}
    for c in classes:
        parts = [v for (f, cc), v in moments.items() if cc == c and f != held_out]
        if not parts:
            continue
        n = sum(p[0] for p in parts)
        s = sum(p[1] for p in parts)
        ss = sum(p[2] for p in parts)
        mean = s / n
        cov = ss / n - np.outer(mean, mean)
        stats[c] = (n, mean, cov)
    total = sum(v[0] for v in stats.values())
    classes = sorted(stats)
    priors = np.log(np.array([stats[c][0] / total for c in classes]))
    means = np.array([stats[c][1] for c in classes])
    variances = np.array([np.clip(np.diag(stats[c][2]), 0, None) for c in classes])
    eps = var_smoothing * variances.max()
    nb = {"classes": classes, "prior": priors, "mean": means, "var": variances + eps}
    pooled = sum(stats[c][0] * stats[c][2] for c in classes) / max(total - len(classes), 1)
    ridge = 1e-3 * max(np.trace(pooled) / dim, 1e-12)
    inv = np.linalg.pinv(pooled + ridge * np.eye(dim))
    lda = {"classes": classes, "prior": priors, "coef": means @ inv,
           "intercept": -0.5 * np.einsum("ij,jk,ik->i", means, inv, means) + priors}
    qinv, qlogdet = [], []
    for c in classes:
        n, mean, cov = stats[c]
        # Shrink toward a scaled identity: class covariances of few rows in
        # many dimensions are singular (constant pixels) or badly conditioned.
        cov = cov * n / max(n - 1, 1)
        cov = (1 - qda_reg) * cov + qda_reg * max(np.trace(cov) / dim, 1e-12) * np.eye(dim)
        sign, logdet = np.linalg.slogdet(cov)
        qinv.append(np.linalg.inv(cov))
        qlogdet.append(logdet)
    qda = {"classes": classes, "prior": priors, "mean": means, "inv": np.array(qinv),
           "logdet": np.array(qlogdet)}
    return {"gaussian_nb": nb, "linear_discriminant": lda, "quadratic_discriminant": qda}


def predict_batch(params: dict, model: str, x: np.ndarray) -> np.ndarray:
    p = params[model]
    classes = np.array(p["classes"])
    if model == "gaussian_nb":
        var = p["var"]
        ll = -0.5 * (np.log(2 * np.pi * var).sum(1)[None, :]
                     + (((x[:, None, :] - p["mean"][None, :, :]) ** 2) / var[None, :, :]).sum(2))
        score = ll + p["prior"][None, :]
    elif model == "linear_discriminant":
        score = x @ p["coef"].T + p["intercept"][None, :]
    else:
        score = np.empty((x.shape[0], len(classes)))
        for j in range(len(classes)):
            d = x - p["mean"][j]
            score[:, j] = -0.5 * np.einsum("ij,jk,ik->i", d, p["inv"][j], d) - 0.5 * p["logdet"][j] + p["prior"][j]
    return classes[np.argmax(score, axis=1)]


def fold_scores(df: DataFrame, vec_col: str, label_col: str, fold_col: str, dim: int,
                folds: list[int]) -> DataFrame:
    """(model, fold, accuracy): each fold scored by models fitted on the others."""
    spark = df.sparkSession
    mom = class_moments(df, vec_col, label_col, fold_col, dim)
    params = {f: fit_models(mom, f, dim) for f in folds}
    shared = spark.sparkContext.broadcast(params)
    schema = T.StructType([T.StructField("model", T.StringType()), T.StructField("fold", T.IntegerType()),
                           T.StructField("n", T.LongType()), T.StructField("correct", T.LongType())])

    def score(batches):
        p_all = shared.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["v"].to_numpy()).astype(float)
            rows = []
            for f, idx in pdf.groupby("f").indices.items():
                y = pdf["y"].to_numpy()[idx]
                for m in MODELS:
                    pred = predict_batch(p_all[int(f)], m, x[idx])
                    rows.append((m, int(f), len(idx), int((pred == y).sum())))
            yield pd.DataFrame(rows, columns=["model", "fold", "n", "correct"])

    parts = df.select(F.col(vec_col).alias("v"), F.col(label_col).alias("y"),
                      F.col(fold_col).alias("f")).mapInPandas(score, schema)
    return (parts.groupBy("model", "fold")
                 .agg((F.sum("correct") / F.sum("n")).alias("accuracy")))
