"""Evaluation of predictions: accuracy, confusion counts, per-class report,
F1, squared and absolute error, cross-entropy, thresholds and hard votes.

Every metric is one aggregation over the scored rows and accepts group
keys, so many folds or models are scored in a single pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = 1e-7


def _grouped(df: DataFrame, by: list[str], total: bool):
    """Group by ``by``; with ``total`` also a grand-total row with null keys."""
    return df.rollup(*by) if total and by else df.groupBy(*by)


def accuracy(df: DataFrame, label: str, pred: str, by: list[str] | None = None,
             total: bool = False) -> DataFrame:
    by = by or []
    return _grouped(df, by, total).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(label) == F.col(pred)).cast("double")).alias("accuracy"))


def confusion_matrix(df: DataFrame, label: str, pred: str, classes: list[int],
                     by: list[str] | None = None) -> DataFrame:
    """Counts per (actual, predicted) over a fixed class list, zero cells
    included: one count per cell as a conditional sum, then unpivoted."""
    by = by or []
    cells = [(a, p) for a in classes for p in classes]
    wide = df.groupBy(*by).agg(*[
        F.count_if((F.col(label) == a) & (F.col(pred) == p)).alias(f"c_{i}")
        for i, (a, p) in enumerate(cells)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c_{i}").alias("n"))
        for i, (a, p) in enumerate(cells)])).alias("_cell")
    return wide.select(*by, stacked).select(*by, "_cell.actual", "_cell.predicted", "_cell.n")


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def classification_report(df: DataFrame, label: str, pred: str, classes: list[int] = (0, 1),
                          by: list[str] | None = None) -> DataFrame:
    """Precision, recall, F1 and support per class, plus 'accuracy',
    'macro avg' and 'weighted avg' rows; 0/0 counts as 0."""
    by = by or []
    y, p = F.col(label), F.col(pred)
    aggs = [F.count(F.lit(1)).alias("_total"), F.count_if(y == p).alias("_correct")]
    for c in classes:
        aggs += [F.count_if((y == c) & (p == c)).alias(f"tp{c}"),
                 F.count_if((y != c) & (p == c)).alias(f"fp{c}"),
                 F.count_if((y == c) & (p != c)).alias(f"fn{c}")]
    base = df.groupBy(*by).agg(*aggs)
    rows = []
    for c in classes:
        tp, fp, fn = F.col(f"tp{c}"), F.col(f"fp{c}"), F.col(f"fn{c}")
        prec = _safe_div(tp, tp + fp)
        rec = _safe_div(tp, tp + fn)
        f1 = _safe_div(2 * prec * rec, prec + rec)
        rows.append((str(c), prec, rec, f1, tp + fn))
    cols = []
    for name, prec, rec, f1, sup in rows:
        cols.append(F.struct(F.lit(name).alias("cls"), prec.alias("precision"), rec.alias("recall"),
                             f1.alias("f1"), sup.cast("long").alias("support")))
    total = F.col("_total")
    acc = _safe_div(F.col("_correct"), total)
    cols.append(F.struct(F.lit("accuracy").alias("cls"), acc.alias("precision"), acc.alias("recall"),
                         acc.alias("f1"), total.cast("long").alias("support")))
    k = len(rows)
    macro = [reduce(lambda a, b: a + b, [r[i] for r in rows]) / k for i in (1, 2, 3)]
    cols.append(F.struct(F.lit("macro avg").alias("cls"), macro[0].alias("precision"),
                         macro[1].alias("recall"), macro[2].alias("f1"), total.cast("long").alias("support")))
    weighted = [_safe_div(reduce(lambda a, b: a + b, [r[i] * r[4] for r in rows]), total) for i in (1, 2, 3)]
    cols.append(F.struct(F.lit("weighted avg").alias("cls"), weighted[0].alias("precision"),
                         weighted[1].alias("recall"), weighted[2].alias("f1"),
                         total.cast("long").alias("support")))
    return base.select(*by, F.explode(F.array(*cols)).alias("_r")).select(*by, "_r.*")


def binary_f1(df: DataFrame, label: str, pred: str, by: list[str] | None = None) -> DataFrame:
    """F1 of class 1."""
    by = by or []
    y, p = F.col(label), F.col(pred)
    tp = F.count_if((y == 1) & (p == 1))
    fp = F.count_if((y != 1) & (p == 1))
    fn = F.count_if((y == 1) & (p != 1))
    return df.groupBy(*by).agg(_safe_div(2 * tp, 2 * tp + fp + fn).alias("f1"))


def log_loss_terms(label: Column, prob: Column, eps: float = EPS) -> Column:
    """Per-row binary cross-entropy with the probability clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(prob, F.lit(eps)), F.lit(1 - eps))
    return -(label * F.log(p) + (1 - label) * F.log(1 - p))


def log_loss(df: DataFrame, label: str, prob: str, by: list[str] | None = None,
             total: bool = False) -> DataFrame:
    by = by or []
    return _grouped(df, by, total).agg(F.count(F.lit(1)).alias("n"),
                               F.avg(log_loss_terms(F.col(label), F.col(prob))).alias("log_loss"))


def apply_threshold(prob: Column, t: float = 0.3) -> Column:
    """Class 1 when the probability is at least t (inclusive)."""
    return F.when(prob >= F.lit(t), F.lit(1)).otherwise(F.lit(0))


def hard_vote(preds: list[Column]) -> tuple[Column, Column]:
    """(votes, vote) for 0/1 predictions: the number of 1 votes, and 1 only
    on a strict majority, so ties go to 0."""
    votes = reduce(lambda a, b: a + b, [p.cast("int") for p in preds])
    return votes.cast("int"), F.when(votes * 2 > len(preds), F.lit(1)).otherwise(F.lit(0))
