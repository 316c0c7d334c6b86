"""Delimited files with free text: round trips, column order and broken records.
The texts are made up to be hard to read back."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import types as T

from quarry.sources.delimited import load_delimited, read_delimited

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("age", T.DoubleType())])
TEXTS = ["tab\there", "two\nlines", "windows\r\nbreak", "lone\rreturn", 'a "quoted" word', '"', '""', "back\\slash\\", '\\"', " spaces ", "\t", "é ñ 日本",
         "a,b;c", "#comment", "x" * 200_000, "id", "NULL", "null", "\n", "'", "\ufeffmark"]


def write_file(path, header, rows, sep):
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, delimiter=sep, lineterminator="\n").writerows([header, *rows])
    return str(path)


@pytest.mark.parametrize("sep", [",", "\t"])
def test_texts_come_back_unchanged(spark, tmp_path, sep):
    rows = [(i, text, i / 7) for i, text in enumerate(TEXTS)]
    path = write_file(tmp_path / "in", ["id", "text", "age"], rows, sep)
    assert [tuple(r) for r in read_delimited(spark, path, SCHEMA, sep).collect()] == [(*row, None) for row in rows]


def test_columns_are_matched_by_header(spark, tmp_path):
    first = write_file(tmp_path / "first", ["age", "note", "id", "text"], [(1.5, "extra", 1, "a"), ("", "", 2, "")], ",")
    second = write_file(tmp_path / "second", ["text", "id"], [("b", 3)], ",")
    table, rejected = load_delimited(spark, {"first": first, "second": second}, SCHEMA, "id", str(tmp_path / "out"))
    assert table.columns == ["id", "source", "text", "age"]
    assert sorted(map(tuple, table.collect())) == [(1, "first", "a", 1.5), (2, "first", None, None), (3, "second", "b", None)]
    assert rejected.count() == 0
    with pytest.raises(ValueError):
        read_delimited(spark, write_file(tmp_path / "third", ["a", "b"], [(1, 2)], ","), SCHEMA)


def test_wrong_records_are_set_aside(spark, tmp_path):
    (tmp_path / "in").write_text("id\ttext\tage\n1\tgood\t2\n2\tshort\n3\ttoo\tlong\t4\nfour\tno id\t5\n6\tno number\tx\n\twithout id\t7\n8\t\"good\ntoo\"\t9\n", encoding="utf-8")
    table, rejected = load_delimited(spark, {"in": str(tmp_path / "in")}, SCHEMA, "id", str(tmp_path / "out"), sep="\t")
    assert sorted(map(tuple, table.collect())) == [(1, "in", "good", 2.0), (8, "in", "good\ntoo", 9.0)]
    assert table.select("id").count() == 2
    rejected = sorted(r.rejected_record for r in rejected.collect())
    assert rejected[:4] == ["2\tshort", "3\ttoo\tlong\t4", "6\tno number\tx", "four\tno id\t5"] and "without id" in rejected[4]


def test_file_without_records(spark, tmp_path):
    path = write_file(tmp_path / "in", ["id", "text", "age"], [], ",")
    table, rejected = load_delimited(spark, {"in": path}, SCHEMA, "id", str(tmp_path / "out"))
    assert table.count() == rejected.count() == 0
