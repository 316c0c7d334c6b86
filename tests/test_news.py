"""News corpus, cleaning, word counts, term weights and models."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import clean_news_tokens, pad_left, strip_tags


def test_cleaning_small_cases(spark):
    df = spark.createDataFrame([("see http://a.b/c?d=1 now",), ("",), (None,), ("Of the DATA data #tag",)], "t string")
    got = [r.x for r in df.select(clean_news_tokens(F.col("t"), ["the", "of"]).alias("x")).collect()]
    assert got == [[], [], [], ["data", "data", "#tag"]]


def test_pad_and_tags(spark):
    df = spark.createDataFrame([([7, 8],), ([1, 2, 3, 4, 5, 6],), ([],)], "ids array<int>")
    got = [r.p for r in df.select(pad_left(F.col("ids"), 4).alias("p")).collect()]
    assert got == [[0, 0, 7, 8], [3, 4, 5, 6], [0, 0, 0, 0]]
    tags = spark.createDataFrame([("a<br />b",)], "t string").select(strip_tags(F.col("t")).alias("x")).first().x
    assert tags == "a b"
