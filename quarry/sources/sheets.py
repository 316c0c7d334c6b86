"""Daily monitoring sheets: one row per (station, day, measure) with 24
hourly text cells, turned into one long table of hourly readings.

Repeated deliveries of a sheet row are collapsed before the 24-way unpivot,
so the shuffle moves one row per sheet rather than one per cell. The latest
export wins; equal export times fall back to the larger row content, which
makes the choice deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.cells import parse_cell
from quarry.sources.tables import HOURS, SCHEMAS

# The 18 measures a sheet may carry.
MEASURES = [
    "AMB_TEMP", "CH4", "CO", "NMHC", "NO", "NO2", "NOx", "O3", "PM10", "PM2.5",
    "RAINFALL", "RH", "SO2", "THC", "WD_HR", "WIND_DIREC", "WIND_SPEED", "WS_HR",
]

DAY_FORMAT = "yyyy/MM/dd"

LONG_COLUMNS = ["station", "measure", "ts", "raw", "value", "status", "exported_at"]
#: Folders of the long table. Exports of one day touch few of them.
PARTITIONS = ["measure", "day"]


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Sheet exports (a Parquet file or folder) with the fixed sheet schema."""
    return spark.read.schema(SCHEMAS["air_sheets"]).parquet(path)


def _day_date(day) -> F.Column:
    return F.to_date(F.try_to_timestamp(day, F.lit(DAY_FORMAT)))


def quarantine_reason(sheets: DataFrame) -> F.Column:
    """Why a sheet row cannot be used, or null when it can."""
    return (F.when(_day_date(F.col("day")).isNull(), F.lit("bad_day"))
            .when(~F.col("measure").isin(MEASURES) | F.col("measure").isNull(),
                  F.lit("unknown_measure")))


def latest_sheet_rows(sheets: DataFrame) -> DataFrame:
    """One sheet row per (station, measure, day): the latest export.

    Invalid rows (unparseable day, unknown measure) are left out; see
    :func:`quarantine_rows`.
    """
    valid = sheets.where(quarantine_reason(sheets).isNull())
    latest = F.max(F.struct("exported_at", *HOURS)).alias("latest")
    return (valid.groupBy("station", "measure", "day").agg(latest)
            .select("station", "measure", "day", "latest.*"))


def quarantine_rows(sheets: DataFrame) -> DataFrame:
    """Sheet rows that cannot be ingested, with the reason."""
    return (sheets.withColumn("reason", quarantine_reason(sheets))
            .where(F.col("reason").isNotNull()))


def unpivot_hours(rows: DataFrame, id_cols: list[str], hour_cols: list[str] = HOURS) -> DataFrame:
    """Wide day rows with one column per hour become one row per hour.

    ``ts`` is the day at 00:00 UTC plus the column's hour, built from epoch
    seconds so it does not depend on the session time zone.
    """
    long = rows.unpivot(id_cols + ["day"], hour_cols, "hour_col", "raw")
    hour = F.substring(F.col("hour_col"), 2, 2).cast("int")
    ts = F.timestamp_seconds(F.unix_date(_day_date(F.col("day"))).cast("bigint") * 86400
                             + hour * 3600)
    return long.withColumn("ts", ts).drop("hour_col", "day")


def long_readings(sheets: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """The long hourly reading table: one row per (station, measure, ts).

    ``measures`` restricts the read; the filter reaches the Parquet scan.
    """
    if measures is not None:
        sheets = sheets.where(F.col("measure").isin(measures))
    rows = latest_sheet_rows(sheets)
    long = unpivot_hours(rows, ["station", "measure", "exported_at"])
    parsed = parse_cell(F.col("raw"))
    return long.select("station", "measure", "ts", "raw",
                       parsed["value"].alias("value"), parsed["status"].alias("status"),
                       "exported_at")


def with_day(df: DataFrame) -> DataFrame:
    """The UTC calendar day of ``ts`` as 'yyyy-MM-dd', from epoch seconds so
    the partition does not depend on the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("ts")) / 86400).cast("int"))
    return df.withColumn("day", day.cast("string"))


def write_table(long: DataFrame, table_path: str) -> None:
    """Write a long reading table from scratch."""
    (with_day(long).repartition(*PARTITIONS).write.mode("overwrite")
        .partitionBy(*PARTITIONS).parquet(table_path))


@dataclass
class IngestResult:
    table_path: str
    quarantine_path: str


def ingest_sheets(sheets: DataFrame, out_dir: str) -> IngestResult:
    """Write the long reading table and a quarantine table of rejected sheet rows. Rerunning over the same input rewrites the
    same rows, so the table is unchanged."""
    table_path = f"{out_dir}/readings"
    quarantine_path = f"{out_dir}/quarantine"
    write_table(long_readings(sheets), table_path)
    quarantine_rows(sheets).write.mode("overwrite").parquet(quarantine_path)
    return IngestResult(table_path, quarantine_path)


def read_long_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*LONG_COLUMNS)
