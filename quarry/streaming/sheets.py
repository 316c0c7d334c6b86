"""Incremental maintenance of the long hourly reading table: batch upserts
and a Structured Streaming ingest of sheet exports.

The table is Parquet partitioned by (measure, day). A batch of sheet rows
is parsed and de-duplicated, merged with the partitions it touches (per
key the latest export wins; on equal export times the incoming row wins),
and those partitions are replaced with Spark's dynamic partition
overwrite. The merged partitions are first written to a staging folder
named after the batch id; a replay of the same batch (after a crash, or a
stream restart from its checkpoint) reuses that finished copy instead of
re-merging, so a partition is never lost half-way and no key is written
twice. Merging is order-free: any arrival order, however late, gives the
table a full ingest would.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.sheets import LONG_COLUMNS, PARTITIONS, long_readings, quarantine_rows, with_day
from quarry.sources.tables import SCHEMAS

KEY = ["station", "measure", "ts"]


@dataclass
class UpsertCounts:
    inserted: int
    replaced: int
    unchanged: int


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def _mark(spark: SparkSession, path: str) -> None:
    """Leaves a sign that a step is done."""
    spark.range(0).write.mode("overwrite").parquet(path)


def remove_tree(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller has written itself."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def merge(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per key, the row with the latest export; the new row wins ties."""
    both = (old.select(*LONG_COLUMNS, F.lit(0).alias("_src"))
               .unionByName(new.select(*LONG_COLUMNS, F.lit(1).alias("_src"))))
    best = F.max(F.struct("exported_at", "_src", *[c for c in LONG_COLUMNS if c not in KEY + ["exported_at"]]))
    return (both.groupBy(*KEY).agg(best.alias("_b"))
                .select(*KEY, "_b.raw", "_b.value", "_b.status", "_b.exported_at"))


def upsert(spark: SparkSession, batch_sheets: DataFrame, table_path: str, staging_root: str,
           batch_id: str) -> UpsertCounts:
    """Merge a batch of sheet rows into the table in place; replaying the
    same batch id changes nothing, also after later batches. The merged rows are
    staged first and a marker closes the staging: a stop before the marker
    leaves the table untouched, one after it is made good from the staged copy.
    The staged copy is removed once it is applied, if this call has made it.
    Rejected sheet rows are written to a quarantine folder in the batch's staging folder."""
    staged = f"{staging_root}/{batch_id}"
    counts_path = f"{staged}/_counts"
    mine = False  # whether this call has staged the rows
    if not path_exists(spark, f"{staged}/complete"):
        incoming = long_readings(batch_sheets)
        incoming_days = with_day(incoming).cache()
        if not path_exists(spark, table_path):
            old = spark.createDataFrame([], incoming_days.schema)
        else:
            touched = F.broadcast(incoming_days.select(*PARTITIONS).distinct())
            old = spark.read.parquet(table_path).join(touched, on=PARTITIONS, how="left_semi")
        old_keys = old.select(*KEY, F.col("raw").alias("_old_raw"), F.col("exported_at").alias("_old_at"),
                              F.col("status").alias("_old_status"))
        cmp = incoming_days.select(*KEY, "raw", "status", "exported_at").join(old_keys, on=KEY, how="left")
        stats = cmp.agg(
            F.count_if(F.col("_old_at").isNull()).alias("inserted"),
            F.count_if(F.col("_old_at").isNotNull() & (F.col("exported_at") >= F.col("_old_at"))
                       & ~(F.col("raw").eqNullSafe(F.col("_old_raw"))
                           & F.col("exported_at").eqNullSafe(F.col("_old_at")))).alias("replaced"),
            F.count(F.lit(1)).alias("total"))
        merged = with_day(merge(old.select(*LONG_COLUMNS), incoming_days.select(*LONG_COLUMNS)))
        merged.repartition(*PARTITIONS).write.mode("overwrite").partitionBy(*PARTITIONS).parquet(f"{staged}/merged")
        stats.write.mode("overwrite").parquet(counts_path)
        quarantine_rows(batch_sheets).write.mode("overwrite").parquet(f"{staged}/quarantine")
        incoming_days.unpersist()
        _mark(spark, f"{staged}/complete")
        mine = True
    if not path_exists(spark, f"{staged}/applied"):
        merged = spark.read.schema(with_day(long_readings(batch_sheets)).schema).parquet(f"{staged}/merged")
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITIONS).parquet(table_path))
        _mark(spark, f"{staged}/applied")
        if mine:
            remove_tree(spark, f"{staged}/merged")
    c = spark.read.parquet(counts_path).first()
    return UpsertCounts(int(c["inserted"]), int(c["replaced"]), int(c["total"] - c["inserted"] - c["replaced"]))


def start_sheet_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                       max_files_per_trigger: int = 1, available_now: bool = True,
                       on_batch=None) -> StreamingQuery:
    """Stream sheet export files from ``source_dir`` into the long table.

    Each micro-batch is upserted with its batch id, so a restart from the
    checkpoint replays an unfinished batch safely. No watermark is set:
    every late day is accepted. ``on_batch(spark, batch_df, batch_id)``
    runs after each upsert when given.
    """
    stream = (spark.readStream.schema(SCHEMAS["air_sheets"])
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    staging = f"{checkpoint.rstrip('/')}/staging"  # goes with the batch numbers that it depends on

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        upsert(spark, batch, table_path, staging, f"batch-{batch_id:012d}")
        if on_batch is not None:
            on_batch(spark, batch, batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
