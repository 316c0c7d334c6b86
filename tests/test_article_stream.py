"""Articles scored as a stream: order of arrival, stops and late verdicts."""

from __future__ import annotations

import os
import shutil

import pytest
from quarry.streaming import articles


def deliver(rows, folder, name):
    """Puts the rows into the folder as one file that appears at once."""
    rows.coalesce(1).write.parquet(f"{folder}-{name}")
    part = next(x for x in os.listdir(f"{folder}-{name}") if x.startswith("part-"))
    os.makedirs(folder, exist_ok=True)
    shutil.copy(f"{folder}-{name}/{part}", f"{folder}/{name}.parquet")


def run(spark, model, root, files=100):
    articles.start_scoring(model, spark, f"{root}/articles", f"{root}/out", files).awaitTermination()
    articles.start_verdicts(spark, f"{root}/verdicts", f"{root}/out", files).awaitTermination()
    return sorted(map(tuple, articles.judged_articles(spark, f"{root}/out").collect()))


def test_nothing_has_arrived(spark, tmp_path):
    judged = articles.judged_articles(spark, str(tmp_path))
    assert judged.count() == 0 and articles.quality(judged).count() == 0
