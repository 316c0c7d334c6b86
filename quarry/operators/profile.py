"""Table profiles: missing counts, value frequencies, label domains, shape.

Each profile is one aggregation over the table: every column's statistic is
computed in the same pass, then unpivoted to a long table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_profile(df: DataFrame, only_missing: bool = False) -> DataFrame:
    """(column_name, missing) for every column, fewest first, then by name."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = wide.unpivot([], df.columns, "column_name", "missing")
    if only_missing:
        long = long.where(F.col("missing") > 0)
    return long.orderBy("missing", "column_name")


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, n) for every value of each column, in one pass.

    The columns are stacked into (column_name, value) pairs by an in-stage
    unpivot, so one shuffle counts all of them. Rows within a column are
    ordered by n descending, then value.
    """
    stacked = df.select(*[F.col(c).cast("string") for c in cols]).unpivot(
        [], cols, "column_name", "value")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy("column_name", F.desc("n"), "value")


def frequencies(df: DataFrame, col: str, dropna: bool = False) -> DataFrame:
    """(col, n) per distinct value, a null bucket included unless ``dropna``;
    ordered by n descending, then value with null last."""
    src = df.where(F.col(col).isNotNull()) if dropna else df
    return (src.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.desc("n"), F.col(col).asc_nulls_last()))


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).alias("columns"))


def group_counts(df: DataFrame, views: list[list[str]]) -> DataFrame:
    """Row counts for several groupings in one scan, as (view, a, b, n).

    ``views`` lists one or two columns each; the view name is the columns
    joined by a comma, a and b the key values as text. Grouping sets let one
    aggregation serve every view.
    """
    dims = sorted({c for v in views for c in v})
    sets = [[F.col(c) for c in v] for v in views]
    gid = F.grouping_id(*[F.col(c) for c in dims]).alias("_gid")
    agg = df.groupingSets(sets, *[F.col(c) for c in dims]).agg(
        F.count(F.lit(1)).alias("n"), gid)
    def of_view(value) -> Column:
        """The value that belongs to the row's grouping."""
        return F.coalesce(*[F.when(F.col("_gid") == sum(1 << (len(dims) - 1 - i) for i, c in enumerate(dims) if c not in v),
                                   value(v)) for v in views])

    return agg.select(of_view(lambda v: F.lit(",".join(v))).alias("view"),
                      of_view(lambda v: F.col(v[0]).cast("string")).alias("a"),
                      of_view(lambda v: F.col(v[1]).cast("string") if len(v) > 1 else F.lit(None).cast("string")).alias("b"), "n")


def group_share(df: DataFrame, by: str, col: str, values: list) -> DataFrame:
    """Share of each ``col`` value within each ``by`` group, pivoted to one
    column per value; a value absent from a group gives null."""
    counts = df.groupBy(by, col).agg(F.count(F.lit(1)).alias("_n"))
    share = counts.withColumn("_share", F.col("_n") / F.sum("_n").over(Window.partitionBy(by)))
    return share.groupBy(by).pivot(col, values).agg(F.first("_share"))
