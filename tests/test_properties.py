"""Property tests: repairs stay between their neighbours and leave present
values alone, numbering is dense whatever the partitioning, hold-outs are
exact and stable."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators.ordering import row_index
from quarry.operators.split import kfold, random_split
from quarry.operators.timeseries import fill_gaps

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

series_values = st.lists(st.one_of(st.none(), st.floats(min_value=-50, max_value=500, allow_nan=False)),
                         min_size=1, max_size=40)


@SETTINGS
@given(values=series_values, method=st.sampled_from(["halving", "midpoint"]))
def test_repair_between_neighbours(spark, values, method):
    t0 = dt.datetime(2018, 10, 1)
    df = spark.createDataFrame([("s", t0 + dt.timedelta(hours=i), v) for i, v in enumerate(values)],
                               "station string, ts timestamp, value double")
    out = [r.value for r in fill_gaps(df, ["station"], "ts", "value", method).orderBy("ts").collect()]
    valid = [i for i, v in enumerate(values) if v is not None]
    for i, v in enumerate(values):
        if v is not None:
            assert out[i] == v
            continue
        before = [j for j in valid if j < i]
        after = [j for j in valid if j > i]
        if not before or not after:
            assert out[i] is None
        else:
            a, b = values[before[-1]], values[after[0]]
            assert min(a, b) - 1e-9 <= out[i] <= max(a, b) + 1e-9


@SETTINGS
@given(keys=st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=200, unique=True),
       parts=st.integers(min_value=1, max_value=7), buckets=st.integers(min_value=1, max_value=9))
def test_row_index_dense_under_any_partitioning(spark, keys, parts, buckets):
    df = spark.createDataFrame([(k, k % 3) for k in keys], "k long, g long").repartition(parts)
    rows = row_index(df, ["k"], by=["g"], n_buckets=buckets).collect()
    for g in range(3):
        mine = sorted((r.k, r.row_index) for r in rows if r.g == g)
        assert [i for _, i in mine] == list(range(len(mine)))


@SETTINGS
@given(n=st.integers(min_value=1, max_value=150), share=st.sampled_from([0.2, 0.25, 0.5]),
       seed=st.integers(min_value=0, max_value=1000))
def test_holdout_exact_and_partition_free(spark, n, share, seed):
    df = spark.createDataFrame([(i * 7919,) for i in range(n)], "id long")
    a = {r.id for r in random_split(df, "id", share, seed).where("split = 'test'").collect()}
    b = {r.id for r in random_split(df.repartition(5), "id", share, seed).where("split = 'test'").collect()}
    assert len(a) == math.ceil(n * share) and a == b


@SETTINGS
@given(n=st.integers(min_value=4, max_value=120), k=st.integers(min_value=2, max_value=6))
def test_folds_disjoint_complete_and_balanced(spark, n, k):
    df = spark.createDataFrame([(i,) for i in range(n)], "id long")
    folds = [r.fold for r in kfold(df, "id", k).orderBy("id").collect()]
    sizes = [folds.count(f) for f in range(k)]
    assert sorted(set(folds)) == list(range(min(k, n)))
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1
    assert folds == sorted(folds)
