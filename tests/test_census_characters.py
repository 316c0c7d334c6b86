"""Survey encoding and folds, and character model table and trees."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from quarry.operators import split
from quarry.plans import census
from tests.oracle import assert_matches

SQL_CASES = [
    (census.census_value_counts, census.VALUE_COUNTS_SQL),
    (census.census_label_codes, census.LABEL_CODES_SQL),
    (census.census_floor_folds, census.FLOOR_FOLDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_matches_expected_sql(spark, data_root, scale, query, sql):
    data_dir = f"{data_root}/{scale}"
    assert_matches(query(spark, data_dir), data_dir, sql)


def test_fold_small_cases(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "id long")
    floor = [r.fold for r in split.kfold_floor(df, "id", 3).orderBy("id").collect()]
    plain = [r.fold for r in split.kfold(df, "id", 3).orderBy("id").collect()]
    assert floor == [0, 0, 0, 1, 1, 1, 2, 2, 2, -1]
    assert plain == [0, 0, 0, 0, 1, 1, 1, 2, 2, 2]


def test_floor_folds_need_k_rows(spark):
    df = spark.createDataFrame([(i,) for i in range(5)], "id long")
    with pytest.raises(Exception):
        split.kfold_floor(df, "id", 10).collect()


def test_income_cv_beats_majority(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    folds = census.income_cv_job(spark, data_dir).collect()
    assert sorted(r.fold for r in folds) == list(range(10))
    mean = sum(r.accuracy for r in folds) / 10
    rate = census.census(spark, data_dir).agg(F.avg((F.col("income") == " >50K").cast("double"))).first()[0]
    assert mean >= max(rate, 1 - rate) + 0.03
