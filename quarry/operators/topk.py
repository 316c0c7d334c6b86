"""Top k rows per group without sorting a whole group in one task.

Rows are first ranked inside (group, hash bucket) partitions and only each
bucket's top k survive; the final ranking per group then sorts at most
k x buckets rows. A key lives in exactly one bucket, so the survivors
always contain the group's true top k, even for a group holding a third of
all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: list[str], order: list[Column], k: int, key: str,
          buckets: int | None = None, name: str = "rank") -> DataFrame:
    buckets = buckets or max(8, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    staged = df.withColumn("_tb", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    local = Window.partitionBy(*by, "_tb").orderBy(*order)
    survivors = staged.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy(*by).orderBy(*order)
    return (survivors.withColumn(name, F.row_number().over(final).cast("int"))
                     .where(F.col(name) <= k).drop("_tb", "_r"))
