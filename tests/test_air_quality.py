"""Hourly PM2.5 chain: sheet parsing, grid, repair, windows and linear fits."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.cells import parse_cell
from quarry.models import linear
from quarry.operators.timeseries import fill_gaps, lag_windows
from quarry.plans import air_quality as aq
from tests.oracle import assert_matches

SQL_CASES = [
    (aq.sheet_cell_status, aq.CELL_STATUS_SQL),
    (aq.pm25_hourly, aq.PM25_HOURLY_SQL),
    (aq.pm25_repair_halving, aq.REPAIR_HALVING_SQL),
    (aq.pm25_repair_midpoint, aq.REPAIR_MIDPOINT_SQL),
    (aq.pm25_lag_windows, aq.LAG_WINDOWS_SQL),
    (aq.pm25_mean_forecast_error, aq.MEAN_FORECAST_ERROR_SQL),
    (aq.pm25_loss_surface, aq.LOSS_SURFACE_SQL),
    (aq.sheet_ingest_job, aq.SHEET_READINGS_SQL),
    (aq.pm25_batch_descent, aq.BATCH_DESCENT_SQL),
    (aq.pm25_minibatch_descent, aq.MINIBATCH_DESCENT_SQL),
    (aq.pm25_online_descent, aq.ONLINE_DESCENT_SQL),
    (aq.pm25_forecast_job, aq.FORECAST_JOB_SQL),
    (aq.sheet_quarantine_report, aq.QUARANTINE_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_matches_expected_sql(spark, data_root, scale, query, sql):
    data_dir = f"{data_root}/{scale}"
    assert_matches(query(spark, data_dir), data_dir, sql)


def test_cell_parsing(spark):
    cells = ["12", "NR", " NR ", "12#", "7x", "NaN", None, "", "-", " 3.5 ", "-2", "21A"]
    df = spark.createDataFrame([(c,) for c in cells], "raw string")
    got = [tuple(r) for r in df.select(parse_cell(F.col("raw")).alias("p")).select("p.*").collect()]
    assert got == [(12.0, "ok"), (0.0, "no_rain"), (0.0, "no_rain"), (None, "flagged"),
                   (None, "flagged"), (None, "invalid"), (None, "missing"), (None, "missing"),
                   (None, "invalid"), (3.5, "ok"), (-2.0, "ok"), (None, "flagged")]


def _series(spark, values):
    t0 = dt.datetime(2018, 10, 1)
    rows = [("s", t0 + dt.timedelta(hours=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "station string, ts timestamp, value double")


@pytest.mark.parametrize("method,values,expected", [
    ("halving", [10, None, None, None, 50], [10, 30, 40, 45, 50]),
    ("midpoint", [10, None, None, None, 50], [10, 30, 30, 30, 50]),
    ("halving", [None, 4, None], [None, 4, None]),
    ("midpoint", [None, 4, None], [None, 4, None]),
])
def test_fill_gaps_small_cases(spark, method, values, expected):
    out = fill_gaps(_series(spark, values), ["station"], "ts", "value", method).orderBy("ts")
    assert [r.value for r in out.collect()] == expected


def test_lag_windows_small_case(spark):
    out = lag_windows(_series(spark, [float(v) for v in range(1, 9)]), ["station"], "ts", "value")
    rows = [(r.x0, r.x5, r.y) for r in out.orderBy("ts").collect()]
    assert rows == [(1.0, 6.0, 7.0), (2.0, 7.0, 8.0)]
    six = lag_windows(_series(spark, [1.0] * 6), ["station"], "ts", "value")
    assert six.count() == 0


def test_descent_two_steps_small_case():
    m = (1.0, 1.0, 1.0, np.array([1.0, 0, 0, 0, 0, 0]), np.array([1.0, 0, 0, 0, 0, 0]),
         np.diag([1.0, 0, 0, 0, 0, 0]))
    plain = linear.descend(m, [m], 0.0, [0.0] * 6, steps=2, rate_w=0.1, rate_b=0.1, carry=0)
    carried = linear.descend(m, [m], 0.0, [0.0] * 6, steps=2, rate_w=0.1, rate_b=0.1, carry=1)
    assert plain[-1][1] == pytest.approx(0.32) and plain[-1][2][0] == pytest.approx(0.32)
    assert carried[-1][1] == pytest.approx(0.32) and carried[-1][2][0] == pytest.approx(0.52)


def test_batch_descent_matches_direct_sums(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    windows = aq.pm25_lag_windows(spark, data_dir).where("split = 'train'").toPandas()
    x = windows[linear.XS].to_numpy()
    y = windows["y"].to_numpy()
    b, w = linear.BATCH_START_B, np.array(linear.BATCH_START_W)
    for _ in range(5):
        r = y - b - x @ w
        b, w = b - 1e-9 * (-2 * r).sum(), w - 1e-10 * (-2 * r[:, None] * x).sum(axis=0)
    hist = aq.pm25_batch_descent(spark, data_dir).where("step = 5").collect()[0]
    assert hist.b == pytest.approx(b, rel=1e-9)
    assert [hist[c] for c in linear.WS] == pytest.approx(list(w), rel=1e-9)


def test_least_squares_matches_numpy(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    windows = aq.pm25_lag_windows(spark, data_dir).toPandas()
    train = windows[windows.split == "train"]
    a = np.column_stack([np.ones(len(train)), train[linear.XS].to_numpy()])
    theta = np.linalg.lstsq(a, train["y"].to_numpy(), rcond=None)[0]
    got = aq.pm25_least_squares(spark, data_dir).collect()[0]
    assert [got.b] + [got[c] for c in linear.WS] == pytest.approx(list(theta), rel=1e-6, abs=1e-8)
    mse = float(np.mean((train["y"].to_numpy() - a @ theta) ** 2))
    assert got.train_mse == pytest.approx(mse, rel=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_equals_full_ingest(spark, data_root, scale):
    from tests.oracle import normalise

    data_dir = f"{data_root}/{scale}"
    merged = normalise([tuple(r) for r in aq.sheet_upsert_job(spark, data_dir).collect()])
    full = normalise([tuple(r) for r in aq.sheet_ingest_job(spark, data_dir).collect()])
    assert merged == full


def test_forest_beats_mean_forecast(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    forest = aq.pm25_forest_forecast(spark, data_dir).groupBy("station").agg(
        F.avg((F.col("y") - F.col("pred")) ** 2).alias("mse")).collect()
    base = {r.station: r.mse for r in aq.pm25_mean_forecast_error(spark, data_dir).where("split = 'test'").collect()}
    assert forest and all(r.mse <= 1.1 * base[r.station] for r in forest)


def _by_station(rows) -> dict:
    found = {}
    for r in sorted(rows, key=lambda r: r.ts):
        found.setdefault(r.station, {})[r.ts] = r.value
    return found


def _next_day(lags: list[float], c) -> list[float]:
    line = list(lags)
    for _ in range(24):
        line.append(c.b + sum(w * x for w, x in zip((c.w0, c.w1, c.w2, c.w3, c.w4, c.w5), line[-6:])))
    return line[6:]


HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_day_ahead_equals_plain_loop(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    coefficients = {r.station: r for r in aq.pm25_least_squares(spark, data_dir).collect()}
    expected = {}
    for station, values in _by_station(aq.pm25_repair_halving(spark, data_dir).collect()).items():
        ends = [t for t in values if all(values.get(t - k * HOUR) is not None for k in range(6))]
        if ends and station in coefficients:
            last = max(ends)
            for k, x in enumerate(_next_day([values[last - k * HOUR] for k in range(5, -1, -1)], coefficients[station]), 1):
                expected[station, k, last + k * HOUR] = x
    got = {(r.station, r.ahead, r.ts): r.forecast for r in aq.pm25_day_ahead_job(spark, data_dir).collect()}
    assert got == pytest.approx(expected) and got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backtest_equals_plain_loop(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    coefficients = {r.station: r for r in aq.pm25_least_squares(spark, data_dir).collect()}
    errors = {}
    for station, values in _by_station(aq.pm25_hourly(spark, data_dir).collect()).items():
        for t in values:
            lags = [values.get(t - k * HOUR) for k in range(5, -1, -1)]
            if station in coefficients and t >= dt.datetime(2018, 12, 1) and None not in lags:
                for k, x in enumerate(_next_day(lags, coefficients[station]), 1):
                    if (real := values.get(t + k * HOUR)) is not None:
                        errors.setdefault((station, k), []).append((x - real, lags[-1] - real))
    expected = {key: (len(e), np.mean([abs(a) for a, _ in e]), np.sqrt(np.mean([a * a for a, _ in e])), np.mean([abs(b) for _, b in e])) for key, e in errors.items()}
    got = {(r.station, r.ahead): (r.n, r.mae, r.rmse, r.naive_mae) for r in aq.pm25_backtest_job(spark, data_dir).collect()}
    assert got.keys() == expected.keys() and got
    for key in got:
        assert got[key] == pytest.approx(expected[key])


def test_latest_lags_skip_gaps(spark):
    start = dt.datetime(2018, 11, 30, 20)
    values = {"a": [1, 2, 3, 4, 5, 6, 7, None, 9, 10], "b": [1, 2, 3, None, 5, 6, 7, 8], "c": [1, 2, 3, "absent", 4, 5, 6, 7]}
    rows = [(s, start + i * HOUR, None if v is None else float(v)) for s, line in values.items() for i, v in enumerate(line) if v != "absent"]
    found = aq.latest_lags(spark.createDataFrame(rows, "station string, ts timestamp, value double")).collect()
    assert [tuple(r) for r in found] == [("a", start + 6 * HOUR, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0)]
