"""Physical plans of the main jobs: no row-at-a-time Python UDFs, no
Cartesian products or nested-loop joins, and numbering that scales."""

from __future__ import annotations

import pytest

from quarry.operators.ordering import row_index, rows_at
from quarry.plans import air_quality, census, passengers, reviews

QUERIES = [
    air_quality.pm25_hourly, air_quality.pm25_repair_halving, air_quality.pm25_lag_windows,
    air_quality.pm25_mean_forecast_error, air_quality.pm25_loss_surface, air_quality.sheet_cell_status,
    passengers.passenger_deck, passengers.passenger_age_fill, passengers.title_sex_crosstab,
    passengers.survival_rates, passengers.fare_box_stats, passengers.age_density,
    passengers.passenger_stratified_folds, census.census_value_counts, census.census_label_codes,
    
     reviews.review_word_index,
    reviews.review_sequences,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_forbidden_operators(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_pm25_reads_only_its_measure(spark, data_root):
    plan = _plan(air_quality.pm25_hourly(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters" in plan and "PM2.5" in plan


def test_row_index_is_dense_and_partitioned(spark):
    df = spark.range(0, 5000).selectExpr("id * 7 % 5003 as k", "id % 3 as g")
    out = row_index(df, ["k"], by=["g"], total_name="n", n_buckets=16)
    plan = _plan(out)
    assert "CartesianProduct" not in plan
    rows = out.collect()
    for g in range(3):
        mine = sorted((r.k, r.row_index) for r in rows if r.g == g)
        assert [i for _, i in mine] == list(range(len(mine)))
        assert all(r.n == len(mine) for r in rows if r.g == g)
    picked = sorted(r.k for r in rows_at(df, ["k"], positions=[0, 1, 4999]).collect())
    assert picked == sorted(sorted(r.k for r in df.collect())[i] for i in (0, 1, 4999))
