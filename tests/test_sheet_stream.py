"""The long reading table kept by batches and streams: stops, replays, a lost checkpoint."""

from __future__ import annotations

import shutil

import pytest

from quarry.plans import air_quality
from quarry.sources.sheets import ingest_sheets, long_readings, read_long_table
from quarry.streaming import sheets
from tests.oracle import normalise


@pytest.fixture(scope="module")
def exports(spark, data_root):
    """Two days of sheets and the same days sent again, in two halves."""
    rows = air_quality.sheets(spark, f"{data_root}/sf0.01").where("day IN ('2018/12/01', '2018/12/02') AND measure IN ('PM2.5', 'RAINFALL', 'CO')")
    return rows.where("measure <> 'CO'").cache(), rows.where("measure <> 'RAINFALL'").cache()


def table_rows(df):
    return normalise(map(tuple, df.collect()))


def expected(exports):
    return table_rows(long_readings(exports[0].union(exports[1])))


@pytest.mark.parametrize("step", ["complete", "applied"])
@pytest.mark.parametrize("after", [False, True])
def test_stop_inside_a_batch(spark, exports, tmp_path, monkeypatch, step, after):
    table = ingest_sheets(exports[0], str(tmp_path)).table_path
    mark = sheets._mark

    def stop(session, path):
        if not path.endswith(step) or after:
            mark(session, path)
        if path.endswith(step):
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(sheets, "_mark", stop)
        sheets.upsert(spark, exports[1], table, f"{tmp_path}/staging", "1")
    for _ in range(2):
        counts = sheets.upsert(spark, exports[1], table, f"{tmp_path}/staging", "1")
        assert counts.inserted == long_readings(exports[1].where("measure = 'CO'")).count()
        assert table_rows(read_long_table(spark, table)) == expected(exports)


def test_stream_starts_again_without_its_checkpoint(spark, exports, tmp_path):
    source, table, checkpoint = (f"{tmp_path}/{x}" for x in ("source", "table", "checkpoint"))
    exports[0].coalesce(1).write.parquet(source)
    sheets.start_sheet_stream(spark, source, table, checkpoint).awaitTermination()
    exports[1].coalesce(1).write.mode("append").parquet(source)
    shutil.rmtree(checkpoint)
    sheets.start_sheet_stream(spark, source, table, checkpoint).awaitTermination()
    assert table_rows(read_long_table(spark, table)) == expected(exports)
