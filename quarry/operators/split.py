"""Hold-outs and folds as columns on the data, never copies of it.

All of them number rows with :func:`quarry.operators.ordering.row_index`,
so none needs a global window, and all are functions of keys and seeds
only, so they do not change with partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import row_index, seeded_key


def contiguous_fold(idx: Column, n: Column, k: int) -> Column:
    """Unshuffled folds of an index 0..n-1: the first n mod k folds hold
    floor(n/k) + 1 rows, the others floor(n/k)."""
    q = F.floor(n / k)
    r = n % k
    big = r * (q + 1)
    return F.when(idx < big, F.floor(idx / (q + 1))).otherwise(
        r + F.floor((idx - big) / q)).cast("int")


def floor_fold(idx: Column, n: Column, k: int) -> Column:
    """Folds of exactly floor(n/k) rows; the last n mod k rows get fold -1,
    so they always train and are never tested."""
    size = F.floor(n / k)
    return F.when(idx < size * k, F.floor(idx / size)).otherwise(F.lit(-1)).cast("int")


def kfold(df: DataFrame, key: str, k: int, by: list[str] | None = None,
          name: str = "fold") -> DataFrame:
    """Contiguous unshuffled folds in key order (per ``by`` group, which
    makes them stratified when ``by`` is the label)."""
    out = row_index(df, [key], by=by, name="_idx", total_name="_n")
    return out.withColumn(name, contiguous_fold(F.col("_idx"), F.col("_n"), k)).drop("_idx", "_n")


def kfold_floor(df: DataFrame, key: str, k: int, name: str = "fold") -> DataFrame:
    """Contiguous folds of floor(n/k) rows with never-tested remainder rows.
    Fails when there are fewer than k rows."""
    if df.isEmpty():
        raise ValueError(f"need at least {k} rows for {k} folds")
    out = row_index(df, [key], name="_idx", total_name="_n")
    guard = F.when(F.col("_n") < k, F.raise_error(F.lit(f"need at least {k} rows for {k} folds")))
    return (out.withColumn(name, F.coalesce(guard.cast("int"),
                                            floor_fold(F.col("_idx"), F.col("_n"), k)))
               .drop("_idx", "_n"))


def random_split(df: DataFrame, key: str, test_size: float, seed: int,
                 name: str = "split") -> DataFrame:
    """Seeded hold-out of exactly ceil(n * test_size) rows. Membership is a
    function of (seed, key) alone: rows are ranked by a seeded hash of the
    key and the first ceil(n * test_size) are 'test'."""
    ranked = row_index(df.withColumn("_h", seeded_key(seed, key)), ["_h", key],
                       name="_idx", total_name="_n")
    cut = F.ceil(F.col("_n") * F.lit(test_size))
    return (ranked.withColumn(name, F.when(F.col("_idx") < cut, F.lit("test")).otherwise(F.lit("train")))
                  .drop("_h", "_idx", "_n"))


def balanced_split(df: DataFrame, key: str, label: str, name: str = "split") -> DataFrame:
    """Per class, the first floor(m/2) rows in key order train and the rest test."""
    ranked = row_index(df, [key], by=[label], name="_idx", total_name="_n")
    return (ranked.withColumn(name, F.when(F.col("_idx") < F.floor(F.col("_n") / 2), F.lit("train"))
                              .otherwise(F.lit("test")))
                  .drop("_idx", "_n"))
