"""Recurrent scoring, per-film opinion, daily air summary, neighbour votes and
edge cases of small jobs, against hand-worked or brute-force results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.text import remove_words
from quarry.models import recurrent
from quarry.operators import split
from quarry.plans import air_quality, passengers, reviews


def test_networks_match_a_step_by_step_version():
    rng = np.random.default_rng(3)
    for states, blocks in ((recurrent.simple_states, 1), (recurrent.gated_states, 4)):
        layers = {"embedding": rng.normal(size=(6, 4)), "input": rng.normal(size=(4, 3 * blocks)),
                  "state": rng.normal(size=(3, 3 * blocks)), "state_bias": rng.normal(size=(1, 3 * blocks))}
        ids = rng.integers(0, 6, size=(5, 7))
        for row, got in zip(ids, states(layers, ids)):
            h = c = np.zeros(3)
            for i in row:
                z = layers["embedding"][i] @ layers["input"] + h @ layers["state"] + layers["state_bias"][0]
                if blocks == 1:
                    h = np.tanh(z)
                else:
                    i_, f, g, o = z[:3], z[3:6], z[6:9], z[9:]
                    c = c / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i_))
                    h = np.tanh(c) / (1 + np.exp(-o))
            assert np.allclose(h, got)


def test_supplied_networks_tell_sentiment(spark, data_root):
    truth = reviews.review_clean(spark, f"{data_root}/sf0.01").select("review_id", "label")
    for job in (reviews.review_recurrent_scores, reviews.review_lstm_scores):
        scored = job(spark, f"{data_root}/sf0.01").join(truth, "review_id")
        n, right = scored.agg(F.count(F.lit(1)), F.avg((F.col("pred") == F.col("label")).cast("double"))).first()
        assert n == truth.count() and right > 0.6


def test_film_opinion_counts_every_review(spark, data_root):
    films = reviews.film_sentiment_job(spark, f"{data_root}/sf0.01")
    assert films.agg(F.sum("n")).first()[0] == reviews.reviews(spark, f"{data_root}/sf0.01").count()


def test_daily_summary_of_directions_and_values(spark):
    rows = [("s", m, f"2018-10-01 0{i}:00:00", v, s) for m, readings in {
        "WIND_DIREC": [(350.0, "ok"), (20.0, "ok")], "WD_HR": [(90.0, "ok"), (270.0, "ok")],
        "RH": [(60.0, "ok"), (70.0, "ok"), (None, "flagged")], "CO": [(None, "missing")]}.items() for i, (v, s) in enumerate(readings)]
    df = spark.createDataFrame(rows, "station string, measure string, t string, value double, status string").withColumn("ts", F.to_timestamp("t"))
    got = {r.measure: tuple(r)[3:] for r in air_quality.daily_summary(df).collect()}
    assert got == {"WIND_DIREC": (2, None, None, 5.0), "WD_HR": (2, None, None, None), "RH": (2, 60.0, 70.0, 65.0), "CO": (0, None, None, None)}


def test_crosstab_keeps_values_apart(spark, data_root, monkeypatch):
    people = spark.createDataFrame([("A, Mr. B", "male"), ("C, Mr. D", "Male"), ("E, Mrs. F", "f.x")], "name string, sex string")
    monkeypatch.setattr(passengers, "passengers", lambda spark, data_dir: people)
    got = {(r.sex, r.title): r.n for r in passengers.title_sex_crosstab(spark, "").collect()}
    assert got == {("male", "Mr"): 1, ("Male", "Mr"): 1, ("f.x", "Mr"): 0, ("male", "Mrs"): 0, ("Male", "Mrs"): 0, ("f.x", "Mrs"): 1}


def test_stop_words_in_any_case_and_folds_of_nothing(spark):
    assert spark.range(1).select(remove_words(F.array(F.lit("the"), F.lit("cat")), ["The"])).first()[0] == ["cat"]
    with pytest.raises(ValueError):
        split.kfold_floor(spark.range(0), "id", 3)


def test_station_without_windows_loses_its_old_errors(spark, tmp_path):
    """Stations with numeric names; the readings are made up for the test."""
    def readings(hours):
        return (spark.range(hours).select(
            F.explode(F.array(F.lit("007"), F.lit("12"))).alias("station"), F.lit("PM2.5").alias("measure"),
            F.timestamp_seconds(F.unix_seconds(F.to_timestamp(F.lit("2018-10-02"))) + F.col("id") * 3600).alias("ts"),
            F.lit("1").alias("raw"), F.lit(1.0).alias("value"), F.lit("ok").alias("status"), F.to_timestamp(F.lit("2018-12-01")).alias("exported_at")))
    from quarry.sources.sheets import write_table
    write_table(readings(48), f"{tmp_path}/full")
    write_table(readings(48).where("station = '12'"), f"{tmp_path}/less")
    stations = spark.createDataFrame([("007",), ("12",)], "station string")
    air_quality.refresh_station_errors(spark, f"{tmp_path}/full", f"{tmp_path}/errors", stations)
    assert {r.station for r in air_quality.read_errors(spark, f"{tmp_path}/errors").collect()} == {"007", "12"}
    air_quality.refresh_station_errors(spark, f"{tmp_path}/less", f"{tmp_path}/errors", stations)
    assert {r.station for r in air_quality.read_errors(spark, f"{tmp_path}/errors").collect()} == {"12"}
