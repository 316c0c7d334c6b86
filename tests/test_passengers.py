"""Passenger profiling, imputation and features against expected-result SQL,
plus split and interval properties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.plans import passengers as px
from tests.oracle import assert_matches

SQL_CASES = [
    (px.passenger_missing_profile, px.MISSING_PROFILE_SQL),
    (px.passenger_port_counts, px.PORT_COUNTS_SQL),
    (px.fare_group_means, px.FARE_GROUP_MEANS_SQL),
    (px.passenger_fill_port_fare, px.FILL_PORT_FARE_SQL),
    (px.passenger_deck, px.DECK_SQL),
    (px.passenger_title, px.TITLE_SQL),
    (px.passenger_age_stats, px.AGE_STATS_SQL),
    (px.passenger_age_fill, px.AGE_FILL_SQL),
    (px.deck_fare_ranking, px.DECK_FARE_RANKING_SQL),
    (px.deck_class_share, px.DECK_CLASS_SHARE_SQL),
    (px.title_sex_crosstab, px.TITLE_SEX_CROSSTAB_SQL),
    (px.family_features, px.FAMILY_FEATURES_SQL),
    (px.passenger_counts, px.PASSENGER_COUNTS_SQL),
    (px.survival_rates, px.SURVIVAL_RATES_SQL),
    (px.fare_box_stats, px.FARE_BOX_STATS_SQL),
    (px.age_density, px.AGE_DENSITY_SQL),
    (px.passenger_one_hot, px.ONE_HOT_SQL),
    (px.passenger_stratified_folds, px.STRATIFIED_FOLDS_SQL),
    (px.passenger_standardize, px.STANDARDIZE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_matches_expected_sql(spark, data_root, scale, query, sql):
    data_dir = f"{data_root}/{scale}"
    assert_matches(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_holdout_is_exact_and_stable(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    a = px.passenger_holdout_split(spark, data_dir)
    n = a.count()
    tests = {r.passenger_id for r in a.where("split = 'test'").collect()}
    assert len(tests) == math.ceil(0.2 * n)
    b = px.passenger_holdout_split(spark.createDataFrame([], "x int").sparkSession, data_dir)
    again = {r.passenger_id for r in b.repartition(7).where("split = 'test'").collect()}
    assert tests == again


def test_fare_quartiles_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r.pclass: r for r in px.passenger_fare_quartiles_approx(spark, data_dir).collect()}
    fares = px.passengers(spark, data_dir).where("fare IS NOT NULL").select("pclass", "fare").collect()
    for cls, row in got.items():
        vals = sorted(r.fare for r in fares if r.pclass == cls)
        n = len(vals)
        assert row.n == n
        for p, v in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            assert v in vals
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


def test_rate_interval_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = px.survival_rate_ci(spark, data_dir).collect()
    again = {(r.pclass, r.sex): (r.lo, r.hi) for r in px.survival_rate_ci(spark, data_dir).collect()}
    for r in rows:
        assert 0 <= r.lo <= r.rate <= r.hi <= 1
        s = math.sqrt(r.rate * (1 - r.rate) / r.n)
        tol = 0.25 * 1.96 * s + 0.01
        # Bounds live in [0, 1], so the normal-approximation target is clipped.
        lo_target = max(0.0, r.rate - 1.96 * s)
        hi_target = min(1.0, r.rate + 1.96 * s)
        assert abs(r.lo - lo_target) <= tol or r.rate in (0.0, 1.0)
        assert abs(r.hi - hi_target) <= tol or r.rate in (0.0, 1.0)
        assert again[(r.pclass, r.sex)] == (r.lo, r.hi)


def test_title_rules_small_case(spark):
    # Names made up for the test.
    names = [("Roe, Mlle. A",), ("Poe, Dr. B",), ("No title",), ("  Doe,  Ms. C ",)]
    df = spark.createDataFrame([(i, n) for i, (n,) in enumerate(names)], "passenger_id long, name string")
    got = [r.title for r in px.with_title(df).orderBy("passenger_id").collect()]
    assert got == ["Miss", "Rare", None, "Mrs"]


def test_deck_rules_small_case(spark):
    rows = [(1, 3, "S", 7.59), (2, 3, "S", 7.60), (3, 3, "S", 11.0), (4, 3, "Q", 8.0)]
    df = spark.createDataFrame(rows, "passenger_id long, pclass int, embarked string, fare double")
    df = df.withColumn("cabin", F.lit(None).cast("string"))
    got = [r.deck for r in px.with_deck(df).orderBy("passenger_id").collect()]
    assert got == ["F", "E", "G", "F"]
