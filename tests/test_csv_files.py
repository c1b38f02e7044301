"""Readers of CSV files on storage, on small files written by the tests."""

import os
import tempfile

from pyspark.sql import functions as F

from fareline.sources import csv_files
from tests.support import assert_same_rows


def _write(text, name="trips.csv"):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_inferred_and_string_scans(spark):
    path = _write("a,b,c\n1,x,2.5\n2,y,\n")
    inferred = csv_files.csv_scan_inferred(spark, path)
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["int", "string", "double"]
    strings = csv_files.csv_scan_strings(spark, path)
    assert {f.dataType.simpleString() for f in strings.schema.fields} == {"string"}
    assert strings.count() == 2


def test_declared_schema_binds_by_position(spark):
    path = _write("first,second\n7,x\n")
    df = csv_files.csv_scan_schema(spark, path, "id int, label string")
    assert df.collect()[0].asDict() == {"id": 7, "label": "x"}


def test_skip_bad_lines_keeps_short_and_drops_long(spark):
    path = _write("a,b,c\n1,x,NA\n2,y\n3,z,w,EXTRA\n")
    rows = [tuple(r) for r in csv_files.csv_scan_skip_bad(spark, path).collect()]
    assert_same_rows(rows, [("1", "x", "NA"), ("2", "y", None)])


def test_sample_types(spark):
    path = _write("i,d,t,s,e\n1,1.5,2019-01-01 00:00:00,x,\n2,2,2019-01-02 10:00:00,1,\n")
    got = [tuple(r) for r in csv_files.csv_sample_types(spark, path).collect()]
    assert got == [(1, "i", "bigint"), (2, "d", "double"), (3, "t", "timestamp"),
                   (4, "s", "string"), (5, "e", "null")]


def test_text_line_count_counts_header(spark):
    path = _write("h\nx\n\ny\n")
    got = csv_files.text_line_count(spark, path).select("lines").first().lines
    assert got == 4
