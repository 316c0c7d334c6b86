"""Hourly PM2.5 forecasting from daily monitoring sheets.

Sheets arrive as one row per (station, day, measure) with 24 hourly text
cells. The jobs here parse them into a long hourly table, lay PM2.5 on a
full hourly grid per station, repair gaps, cut six-hour lag windows and fit
or score six-lag linear models per station. Train is October and November
2018, test is December 2018.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.models import linear
from quarry.operators.timeseries import FORECAST_SPLITS, fill_gaps, hourly_grid, lag_windows, split_by_time
from quarry.session import new_output_dir
from quarry.streaming import sheets as streaming_sheets
from quarry.sources.sheets import ingest_sheets, long_readings, quarantine_rows, read_long_table, read_sheets
from quarry.sources.tables import table_path

PM25 = "PM2.5"
SERIES = ["station"]
SPLIT_SERIES = ["station", "split"]


def sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sheets(spark, table_path(data_dir, "air_sheets"))


DAY_HOURS = 24
# Measures in degrees of a circle.
DIRECTIONS = ["WD_HR", "WIND_DIREC"]


# ---------------------------------------------------------------- building blocks

def pm25_series(sheet_rows: DataFrame) -> DataFrame:
    """PM2.5 on a full hourly grid per station: value when the cell parsed
    as ok, else null; status 'absent' for hours without a sheet row."""
    return series_from_readings(long_readings(sheet_rows, measures=[PM25]))


def series_from_readings(readings: DataFrame) -> DataFrame:
    """The hourly PM2.5 grid from long-table readings of PM2.5."""
    readings = readings.select("station", "ts", "value", "status")
    grid = hourly_grid(readings, SERIES, "ts")
    return grid.select("station", "ts",
                       F.when(F.col("status") == "ok", F.col("value")).alias("value"),
                       F.coalesce(F.col("status"), F.lit("absent")).alias("status"))


def pm25_repaired(sheet_rows: DataFrame, method: str = "halving") -> DataFrame:
    return repaired_from_series(pm25_series(sheet_rows), method)


def repaired_from_series(series: DataFrame, method: str = "halving") -> DataFrame:
    series = split_by_time(series, "ts")
    repaired = fill_gaps(series.select("station", "split", "ts", "value"), SPLIT_SERIES, "ts",
                         "value", method)
    return repaired.select("station", "split", "ts", "value", "repaired")


def first_split_day() -> str:
    """The first sheet day any split uses, as a 'yyyy/MM/dd' string."""
    return min(lo for _, lo, _ in FORECAST_SPLITS).strftime("%Y/%m/%d")


def pm25_windows(sheet_rows: DataFrame) -> DataFrame:
    """Six-hour windows of the repaired series. Days before the first split
    cannot contribute to any window (hours before a split's first reading
    are null and end up in no window), so they are dropped at the scan: the
    'yyyy/MM/dd' text orders like the dates and the filter is pushed into
    the Parquet read."""
    recent = sheet_rows.where(F.col("day") >= F.lit(first_split_day()))
    return lag_windows(pm25_repaired(recent), SPLIT_SERIES, "ts", "value")


def mean_forecast_errors_from_readings(readings: DataFrame) -> DataFrame:
    """Six-hour-mean forecast errors per (station, split) from long-table
    PM2.5 readings."""
    windows = lag_windows(repaired_from_series(series_from_readings(readings)), SPLIT_SERIES, "ts", "value")
    return forecast_errors(mean_forecast(windows), SPLIT_SERIES)


def forecast_errors(scored: DataFrame, keys: list[str]) -> DataFrame:
    e = F.col("y") - F.col("pred")
    return scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                     F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"))


def mean_forecast(windows: DataFrame) -> DataFrame:
    return windows.withColumn("pred", sum(F.col(c) for c in linear.XS) / 6.0)


# ---------------------------------------------------------------- queries

def sheet_cell_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell counts per (measure, status) after collapsing repeated rows,
    with each status's share of the measure's cells."""
    cells = long_readings(sheets(spark, data_dir)).groupBy("measure", "status").count()
    total = F.sum("count").over(Window.partitionBy("measure"))
    return cells.select("measure", "status", F.col("count").alias("n"),
                        (F.col("count") / total).alias("share"))


def sheet_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and de-duplicate the sheets into the long hourly table, written
    partitioned by measure with a quarantine of rejected rows; returns the
    table as written."""
    out = new_output_dir(spark, "sheet_ingest")
    result = ingest_sheets(sheets(spark, data_dir), out)
    return read_long_table(spark, result.table_path)


def median_export_time(sheet_rows: DataFrame):
    secs = sheet_rows.agg(F.percentile(F.unix_micros("exported_at"), F.lit(0.5)).alias("m")).first()["m"]
    return sheet_rows.sparkSession.range(1).select(F.timestamp_micros(F.lit(int(secs))).alias("t")).first()["t"]


def sheet_upsert_job(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Build the stored table from rows exported before ``cutoff`` (default:
    the median export time), then merge the rest in place as one batch,
    twice, to show that a replay changes nothing. Counts of inserted and
    replaced keys are written beside the table."""
    rows = sheets(spark, data_dir)
    cutoff = cutoff if cutoff is not None else median_export_time(rows)
    out = new_output_dir(spark, "sheet_upsert")
    table = ingest_sheets(rows.where(F.col("exported_at") < F.lit(cutoff)), out).table_path
    batch = rows.where(F.col("exported_at") >= F.lit(cutoff))
    counts = [streaming_sheets.upsert(spark, batch, table, f"{out}/staging", f"cutoff-{run}")
              for run in ("first", "replay")]
    spark.createDataFrame([(run, c.inserted, c.replaced, c.unchanged) for run, c in zip(("first", "replay"), counts)],
                          "run string, inserted bigint, replaced bigint, unchanged bigint") \
        .write.mode("overwrite").parquet(f"{out}/counts")
    return read_long_table(spark, table)


def daily_summary(readings: DataFrame) -> DataFrame:
    """Usable hours, extremes and mean per (station, measure, UTC day).
    Directions have no extremes; their mean is that of the hours' unit vectors."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int")).alias("day")
    value = F.when(F.col("status").isin("ok", "no_rain"), F.col("value"))
    turned = F.col("measure").isin(DIRECTIONS)
    east, north = F.sum(F.sin(F.radians(value))), F.sum(F.cos(F.radians(value)))
    heading = F.pmod(F.round(F.degrees(F.atan2(east, north)), 2), F.lit(360.0)) + 0.0
    heading = F.when(F.hypot(east, north) >= 1e-6, F.round(heading, 2))
    return readings.groupBy("station", "measure", day).agg(
        F.count(value).cast("int").alias("n_valid"),
        F.when(~turned, F.min(value)).alias("min_value"), F.when(~turned, F.max(value)).alias("max_value"),
        F.when(turned, heading).otherwise(F.avg(value)).alias("mean_value"))


def air_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summary of all measures, written as a table."""
    path = f"{new_output_dir(spark, 'air_daily')}/days"
    daily_summary(long_readings(sheets(spark, data_dir))).write.parquet(path)
    return spark.read.parquet(path)


def refresh_station_errors(spark: SparkSession, table_path: str, errors_path: str,
                           stations: DataFrame) -> None:
    """Recompute the six-hour-mean forecast errors of the given stations
    from the stored readings and replace their partitions of the error
    table. A station's series is bounded by its time range, and untouched
    stations are not read."""
    first_day = first_split_day().replace("/", "-")
    readings = (spark.read.parquet(table_path)
                .where((F.col("measure") == PM25) & (F.col("day") >= F.lit(first_day)))
                .join(F.broadcast(stations.select("station").distinct()), on="station", how="left_semi"))
    # A station left without windows gets an empty marker row, so that its old errors go too.
    known = stations.select("station").distinct()
    errors = known.join(mean_forecast_errors_from_readings(readings), "station", "left")
    (errors.repartition("station").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("station").parquet(errors_path))


def read_errors(spark: SparkSession, errors_path: str) -> DataFrame:
    """The current errors; station names stay text whatever they look like."""
    return (spark.read.schema("split string, n bigint, mse double, mae double, station string").parquet(errors_path)
            .where("split IS NOT NULL").select("station", "split", "n", "mse", "mae"))


def sheet_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows the ingest rejects, counted per (reason, measure as sent)."""
    rows = quarantine_rows(sheets(spark, data_dir))
    return rows.groupBy("reason", "measure").agg(F.count(F.lit(1)).alias("n"))


def pm25_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return pm25_series(sheets(spark, data_dir))


def pm25_repair_halving(spark: SparkSession, data_dir: str) -> DataFrame:
    return pm25_repaired(sheets(spark, data_dir), "halving")


def pm25_repair_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return pm25_repaired(sheets(spark, data_dir), "midpoint")


def pm25_lag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return pm25_windows(sheets(spark, data_dir))


def pm25_mean_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_errors(mean_forecast(pm25_windows(sheets(spark, data_dir))), SPLIT_SERIES)


def _train(windows: DataFrame) -> DataFrame:
    return windows.where(F.col("split") == "train")


def pm25_loss_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear.loss_surface(_train(pm25_windows(sheets(spark, data_dir))), SERIES)


def pm25_batch_descent(spark: SparkSession, data_dir: str, carry: int = 0) -> DataFrame:
    return linear.batch_descent(_train(pm25_windows(sheets(spark, data_dir))), SERIES, carry=carry)


def pm25_minibatch_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear.minibatch_descent(_train(pm25_windows(sheets(spark, data_dir))), SERIES)


def pm25_online_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    windows = pm25_windows(sheets(spark, data_dir)).cache()
    params = linear.online_descent(_train(windows), SERIES)
    errs = linear.mean_squared_error_of(params.drop("n"), windows, SERIES)
    pivot = errs.groupBy(*SERIES).agg(
        F.max(F.when(F.col("split") == "train", F.col("mse"))).alias("train_mse"),
        F.max(F.when(F.col("split") == "test", F.col("mse"))).alias("test_mse"))
    return params.join(pivot, on=SERIES, how="left").select(
        "station", "n", "b", *linear.WS, "train_mse", "test_mse")


def pm25_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    windows = pm25_windows(sheets(spark, data_dir)).cache()
    params = linear.least_squares(_train(windows), SERIES)
    scored = linear.predict(windows, params, SERIES)
    e = F.col("y") - F.col("pred")
    errs = scored.groupBy(*SERIES).agg(
        F.avg(F.when(F.col("split") == "train", e * e)).alias("train_mse"),
        F.avg(F.when(F.col("split") == "test", e * e)).alias("test_mse"))
    return params.join(errs, on=SERIES, how="left").select(
        "station", "b", *linear.WS, "train_mse", "test_mse")


def latest_lags(series: DataFrame) -> DataFrame:
    """The last six hours in a row of each station that all have a value, as
    x0.. (oldest first), and the time of the newest."""
    order = Window.partitionBy("station").orderBy("ts")
    lags = [F.lag("value", linear.P - 1 - m).over(order).alias(x) for m, x in enumerate(linear.XS)]
    rows = series.select("station", "ts", *lags, F.lag("ts", linear.P - 1).over(order).alias("first")).dropna(subset=linear.XS)
    unbroken = F.unix_seconds("ts") - F.unix_seconds("first") == 3600 * (linear.P - 1)
    return rows.where(unbroken).groupBy("station").agg(F.max(F.struct("ts", *linear.XS)).alias("last")).select("station", "last.*")


def pm25_day_ahead_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 of each station for the 24 hours after its latest readings. The
    coefficients and the forecasts are written as tables."""
    out = new_output_dir(spark, "pm25_day_ahead")
    recent = sheets(spark, data_dir).where(F.col("day") >= F.lit(first_split_day()))
    pm25_repaired(recent).write.parquet(f"{out}/series")
    series = spark.read.parquet(f"{out}/series")
    linear.least_squares(_train(lag_windows(series, SPLIT_SERIES, "ts", "value")), SERIES).write.parquet(f"{out}/coefficients")
    ahead = linear.forecast_ahead(latest_lags(series), spark.read.parquet(f"{out}/coefficients"), SERIES, DAY_HOURS)
    hours = ahead.select("station", "ts", F.posexplode("forecasts").alias("step", "forecast"))
    hours.select("station", (F.col("step") + 1).alias("ahead"), F.timestamp_seconds(F.unix_seconds("ts") + 3600 * (F.col("step") + 1)).alias("ts"),
                 "forecast").write.parquet(f"{out}/forecasts")
    return spark.read.parquet(f"{out}/forecasts")


def pm25_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the day-ahead forecast at each of its hours, from every six hours
    of December that were all measured, beside the error of repeating the last reading."""
    out = new_output_dir(spark, "pm25_backtest")
    sheet_rows = sheets(spark, data_dir).where(F.col("day") >= F.lit(first_split_day()))
    params = linear.least_squares(_train(pm25_windows(sheet_rows)), SERIES)
    order = Window.partitionBy("station").orderBy("ts")
    measured = pm25_series(sheet_rows).select(
        "station", "ts", *(F.lag("value", linear.P - 1 - m).over(order).alias(x) for m, x in enumerate(linear.XS)),
        F.array(*(F.lead("value", step).over(order) for step in range(1, DAY_HOURS + 1))).alias("later"))
    starts = measured.where(F.col("ts") >= F.lit(FORECAST_SPLITS[1][1])).dropna(subset=linear.XS)
    pairs = F.posexplode(F.arrays_zip("forecasts", "later")).alias("step", "pair")
    hours = (linear.forecast_ahead(starts, params, SERIES, DAY_HOURS).select("station", F.col(linear.XS[-1]).alias("last"), pairs)
             .where("pair.later IS NOT NULL"))
    error, naive = F.col("pair.forecasts") - F.col("pair.later"), F.col("last") - F.col("pair.later")
    (hours.groupBy("station", (F.col("step") + 1).alias("ahead"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(naive)).alias("naive_mae"))
        .write.parquet(f"{out}/errors"))
    return spark.read.parquet(f"{out}/errors")


def pm25_forest_forecast(spark: SparkSession, data_dir: str, num_trees: int = 60,
                         max_depth: int = 8, seed: int = 7) -> DataFrame:
    """One random forest over all stations' training windows, features the
    six lags plus their mean; predictions for every test window."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    windows = pm25_windows(sheets(spark, data_dir)).withColumn(
        "xmean", sum(F.col(c) for c in linear.XS) / 6.0)
    assembled = VectorAssembler(inputCols=linear.XS + ["xmean"], outputCol="features").transform(windows)
    train = assembled.where(F.col("split") == "train")
    test = assembled.where(F.col("split") == "test")
    model = RandomForestRegressor(labelCol="y", featuresCol="features", numTrees=num_trees,
                                  maxDepth=max_depth, minInstancesPerNode=5, seed=seed).fit(train)
    return model.transform(test).select("station", "ts", "y", F.col("prediction").alias("pred"))


def pm25_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full forecast run: parse and repair the sheets, cut windows, write
    the loss grid and the full-batch descent history, pick the best training
    iterate and write its train and test error per station."""
    out = new_output_dir(spark, "pm25_forecast")
    windows = pm25_windows(sheets(spark, data_dir))
    windows.write.mode("overwrite").parquet(f"{out}/windows")
    windows = spark.read.parquet(f"{out}/windows")
    train = _train(windows)
    linear.loss_surface(train, SERIES).write.mode("overwrite").parquet(f"{out}/loss_grid")
    linear.batch_descent(train, SERIES).write.mode("overwrite").parquet(f"{out}/descent")
    best = (spark.read.parquet(f"{out}/descent").where(F.col("best"))
            .select("station", "b", *linear.WS))
    errors = forecast_errors(linear.predict(windows, best, SERIES), SPLIT_SERIES)
    errors.write.mode("overwrite").parquet(f"{out}/errors")
    return spark.read.parquet(f"{out}/errors")


# ---------------------------------------------------------------- expected-result SQL

_CELL_LIST = ", ".join(f"h{h:02d}" for h in range(24))
_MEASURE_LIST = ", ".join(
    f"'{m}'" for m in ["AMB_TEMP", "CH4", "CO", "NMHC", "NO", "NO2", "NOx", "O3", "PM10", "PM2.5",
                       "RAINFALL", "RH", "SO2", "THC", "WD_HR", "WIND_DIREC", "WIND_SPEED", "WS_HR"])

# Long hourly readings of every sheet, as a CTE named "readings".
READINGS_CTE_SQL = f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station, measure, day
      ORDER BY exported_at DESC NULLS LAST, {", ".join(f"h{h:02d} DESC NULLS LAST" for h in range(24))}) AS rk
  FROM air_sheets
  WHERE try_strptime(day, '%Y/%m/%d') IS NOT NULL AND measure IN ({_MEASURE_LIST})
),
cells AS (
  SELECT station, measure, exported_at,
         CAST(strptime(day, '%Y/%m/%d') AS TIMESTAMP) + to_hours(hr) AS ts,
         [{_CELL_LIST}][hr + 1] AS raw
  FROM ranked, range(24) AS h(hr)
  WHERE rk = 1
),
readings AS (
  SELECT station, measure, ts, raw,
    CASE WHEN t = 'NR' THEN 0.0
         WHEN regexp_full_match(t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(t AS DOUBLE)
    END AS value,
    CASE WHEN raw IS NULL OR t = '' THEN 'missing'
         WHEN t = 'NR' THEN 'no_rain'
         WHEN regexp_full_match(t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN 'ok'
         WHEN regexp_matches(t, '[#*xA]') THEN 'flagged'
         ELSE 'invalid' END AS status,
    exported_at
  FROM (SELECT *, regexp_replace(raw, '^\\s+|\\s+$', '', 'g') AS t FROM cells)
)"""

SHEET_READINGS_SQL = f"WITH {READINGS_CTE_SQL}\nSELECT * FROM readings"

CELL_STATUS_SQL = f"""WITH {READINGS_CTE_SQL}
SELECT measure, status, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY measure) AS share
FROM readings GROUP BY measure, status"""

# PM2.5 on the hourly grid per station, as a CTE named "hourly".
HOURLY_CTE_SQL = f"""{READINGS_CTE_SQL},
pm AS (SELECT station, ts, value, status FROM readings WHERE measure = 'PM2.5'),
bounds AS (SELECT station, min(ts) AS lo, max(ts) AS hi FROM pm GROUP BY station),
grid AS (SELECT station, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM bounds),
hourly AS (
  SELECT g.station, g.ts, CASE WHEN p.status = 'ok' THEN p.value END AS value,
         coalesce(p.status, 'absent') AS status
  FROM grid g LEFT JOIN pm p ON g.station = p.station AND g.ts = p.ts
)"""

PM25_HOURLY_SQL = f"WITH {HOURLY_CTE_SQL}\nSELECT * FROM hourly"


def _repair_cte(method: str) -> str:
    if method == "halving":
        fill = "nxt + (prv - nxt) * power(0.5, rn - prv_rn)"
    else:
        fill = "(prv + nxt) / 2.0"
    return f"""{HOURLY_CTE_SQL},
split AS (
  SELECT station, ts, value,
         CASE WHEN ts < TIMESTAMP '2018-12-01' THEN 'train' ELSE 'test' END AS split
  FROM hourly WHERE ts >= TIMESTAMP '2018-10-01'
),
marks AS (
  SELECT *,
    row_number() OVER (PARTITION BY station, split ORDER BY ts) AS rn,
    last_value(value IGNORE NULLS) OVER (PARTITION BY station, split ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prv,
    first_value(value IGNORE NULLS) OVER (PARTITION BY station, split ORDER BY ts
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nxt
  FROM split
),
marks2 AS (
  SELECT *, max(CASE WHEN value IS NOT NULL THEN rn END) OVER (PARTITION BY station, split ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prv_rn
  FROM marks
),
repaired AS (
  SELECT station, split, ts,
    CASE WHEN value IS NULL AND prv IS NOT NULL AND nxt IS NOT NULL THEN {fill} ELSE value END AS value,
    (value IS NULL AND prv IS NOT NULL AND nxt IS NOT NULL) AS repaired
  FROM marks2
)"""


REPAIR_HALVING_SQL = f"WITH {_repair_cte('halving')}\nSELECT * FROM repaired"
REPAIR_MIDPOINT_SQL = f"WITH {_repair_cte('midpoint')}\nSELECT * FROM repaired"

_LAGS = ",\n    ".join(
    f"lag(value, {6 - m}) OVER (PARTITION BY station, split ORDER BY ts) AS x{m}" for m in range(6))

WINDOWS_CTE_SQL = f"""{_repair_cte('halving')},
lagged AS (
  SELECT station, split, ts,
    {_LAGS},
    value AS y
  FROM repaired
),
windows AS (
  SELECT * FROM lagged
  WHERE x0 IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL
    AND x4 IS NOT NULL AND x5 IS NOT NULL AND y IS NOT NULL
)"""

LAG_WINDOWS_SQL = f"WITH {WINDOWS_CTE_SQL}\nSELECT * FROM windows"

MEAN_FORECAST_ERROR_SQL = f"""WITH {WINDOWS_CTE_SQL}
SELECT station, split, count(*) AS n,
       avg(power(y - (x0 + x1 + x2 + x3 + x4 + x5) / 6.0, 2)) AS mse,
       avg(abs(y - (x0 + x1 + x2 + x3 + x4 + x5) / 6.0)) AS mae
FROM windows GROUP BY station, split"""

LOSS_SURFACE_SQL = f"""WITH {WINDOWS_CTE_SQL},
cand AS (
  SELECT i, j, CAST(-0.0855 + 0.005 * i AS DOUBLE) AS b,
         -0.07695 + 0.0005 * (6 * j + 0) AS w0, -0.07695 + 0.0005 * (6 * j + 1) AS w1,
         -0.07695 + 0.0005 * (6 * j + 2) AS w2, -0.07695 + 0.0005 * (6 * j + 3) AS w3,
         -0.07695 + 0.0005 * (6 * j + 4) AS w4, -0.07695 + 0.0005 * (6 * j + 5) AS w5
  FROM range(35) AS a(i), range(35) AS c(j)
),
losses AS (
  SELECT station, CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, b,
    avg(power(y - b - w0 * x0 - w1 * x1 - w2 * x2 - w3 * x3 - w4 * x4 - w5 * x5, 2)) AS loss
  FROM windows, cand WHERE split = 'train'
  GROUP BY station, i, j, b
)
SELECT *, row_number() OVER (PARTITION BY station ORDER BY loss, i, j) = 1 AS best FROM losses"""


def _descent_sql(minibatch: bool = False) -> str:
    """Recursive SQL of gradient descent on per-station sums: full batch,
    or rotating 200-window batches with the loss over all windows."""
    p = range(6)
    sums = ", ".join(["count(*) AS n", "sum(y) AS sy", "sum(y * y) AS syy"]
                     + [f"sum(x{i}) AS sx{i}" for i in p] + [f"sum(x{i} * y) AS sxy{i}" for i in p]
                     + [f"sum(x{i} * x{j}) AS s{i}{j}" for i in p for j in p])
    wsx = " + ".join(f"w{i} * sx{i}" for i in p)
    gb = f"-2 * (g.sy - g.n * d.b - ({' + '.join(f'd.w{i} * g.sx{i}' for i in p)}))"
    gw = {i: f"-2 * (g.sxy{i} - d.b * g.sx{i} - (" + " + ".join(f"d.w{k} * g.s{i}{k}" for k in p) + "))" for i in p}
    quad = " + ".join(f"w{i} * w{k} * s{i}{k}" for i in p for k in p)
    wsxy = " + ".join(f"w{i} * sxy{i}" for i in p)
    loss = f"(syy - 2 * d.b * sy + n * d.b * d.b - 2 * ({wsxy}) + 2 * d.b * ({wsx}) + {quad}) / n"
    start_b = linear.MINIBATCH_START_B if minibatch else linear.BATCH_START_B
    start_ws = linear.MINIBATCH_START_W if minibatch else linear.BATCH_START_W
    start_w = ", ".join(f"CAST({v!r} AS DOUBLE) AS w{i}" for i, v in enumerate(start_ws))
    steps = ", ".join([f"d.b - 1e-9 * ({gb})"] + [f"d.w{i} - 1e-10 * ({gw[i]})" for i in p])
    if minibatch:
        batches = f"""numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY station ORDER BY ts) - 1) // 200 AS batch
  FROM windows WHERE split = 'train'
),
mb AS (SELECT station, batch, {sums} FROM numbered GROUP BY station, batch),
nb AS (SELECT station, count(*) AS batches FROM mb GROUP BY station),"""
        step_join = ("JOIN nb ON d.station = nb.station "
                     "JOIN mb g ON g.station = d.station AND g.batch = d.step % nb.batches")
        best = ""
    else:
        batches = ""
        step_join = "JOIN m g ON g.station = d.station"
        best = (",\n  step > 0 AND row_number() OVER (PARTITION BY station ORDER BY "
                "CASE WHEN step = 0 THEN 1 ELSE 0 END, loss, step) = 1 AS best")
    return f"""WITH RECURSIVE {_descent_ctes(sums, batches, start_b, start_w, steps, step_join, loss)}
SELECT station, CAST(step AS INTEGER) AS step, b, w0, w1, w2, w3, w4, w5, loss{best}
FROM scored"""


def _descent_ctes(sums, batches, start_b, start_w, steps, step_join, loss) -> str:
    return f"""{WINDOWS_CTE_SQL},
m AS (SELECT station, {sums} FROM windows WHERE split = 'train' GROUP BY station),
{batches}
d AS (
  SELECT station, 0 AS step, CAST({start_b!r} AS DOUBLE) AS b, {start_w} FROM m
  UNION ALL
  SELECT d.station, d.step + 1, {steps}
  FROM d {step_join}
  WHERE d.step < {linear.STEPS}
),
scored AS (SELECT d.*, {loss} AS loss FROM d JOIN m ON d.station = m.station)"""


BATCH_DESCENT_SQL = _descent_sql()
MINIBATCH_DESCENT_SQL = _descent_sql(minibatch=True)


def _online_sql() -> str:
    p = range(6)
    r = "(t.y - d.b - (" + " + ".join(f"d.w{i} * t.x{i}" for i in p) + "))"
    steps = ", ".join([f"d.b - 1e-9 * (-2 * {r})"] + [f"d.w{i} - 1e-10 * (-2 * {r} * t.x{i})" for i in p])
    start_w = ", ".join(f"CAST({v!r} AS DOUBLE) AS w{i}" for i, v in enumerate(linear.MINIBATCH_START_W))
    resid = "(w.y - f.b - (" + " + ".join(f"f.w{i} * w.x{i}" for i in p) + "))"
    return f"""WITH RECURSIVE {WINDOWS_CTE_SQL},
tw AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY ts) AS idx FROM windows WHERE split = 'train'),
d AS (
  SELECT station, 0 AS idx, CAST({linear.MINIBATCH_START_B!r} AS DOUBLE) AS b, {start_w}
  FROM (SELECT DISTINCT station FROM tw)
  UNION ALL
  SELECT d.station, d.idx + 1, {steps}
  FROM d JOIN tw t ON t.station = d.station AND t.idx = d.idx + 1
),
final AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY station ORDER BY idx DESC) = 1),
errs AS (
  SELECT f.station,
    avg(CASE WHEN w.split = 'train' THEN {resid} * {resid} END) AS train_mse,
    avg(CASE WHEN w.split = 'test' THEN {resid} * {resid} END) AS test_mse
  FROM final f JOIN windows w ON w.station = f.station GROUP BY f.station
)
SELECT station, CAST(idx AS BIGINT) AS n, b, w0, w1, w2, w3, w4, w5, train_mse, test_mse
FROM final JOIN errs USING (station)"""


ONLINE_DESCENT_SQL = _online_sql()


def _forecast_job_sql() -> str:
    head = BATCH_DESCENT_SQL[:BATCH_DESCENT_SQL.rindex("SELECT station, CAST(step")]
    pred = "b.b + " + " + ".join(f"b.w{i} * w.x{i}" for i in range(6))
    return f"""{head.rstrip()},
best AS (
  SELECT * FROM scored WHERE step > 0
  QUALIFY row_number() OVER (PARTITION BY station ORDER BY loss, step) = 1
)
SELECT w.station, w.split, count(*) AS n, avg(power(w.y - ({pred}), 2)) AS mse,
       avg(abs(w.y - ({pred}))) AS mae
FROM windows w JOIN best b ON w.station = b.station
GROUP BY w.station, w.split"""


FORECAST_JOB_SQL = _forecast_job_sql()

QUARANTINE_REPORT_SQL = f"""SELECT reason, measure, count(*) AS n FROM (
  SELECT measure, CASE WHEN try_strptime(day, '%Y/%m/%d') IS NULL THEN 'bad_day'
                       WHEN measure IS NULL OR measure NOT IN ({_MEASURE_LIST}) THEN 'unknown_measure' END AS reason
  FROM air_sheets
) WHERE reason IS NOT NULL GROUP BY reason, measure"""
