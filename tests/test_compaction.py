"""Merging small files: same rows, fewer files, and a lake that readers can always use."""

import tempfile

import pytest

from fareline.sinks import compaction
from fareline.sinks.compaction import lake_compaction, merge_small_files, partition_files

ROWS = "VendorID double, total_amount double, year int, month int"


@pytest.fixture
def lake(spark):
    """A lake of made-up trips: three files in one month, one in another; rows repeat."""
    folder = tempfile.mkdtemp(prefix="lake-")
    for rows in ([(1.0, 5.5, 2020, 1), (1.0, 5.5, 2020, 1)], [(1.0, 5.5, 2020, 1)], [(None, None, 2020, 1), (2.0, 1.0, 2020, 2)]):
        spark.createDataFrame(rows, ROWS).coalesce(1).write.mode("append").partitionBy("year", "month").parquet(f"{folder}/lake")
    spark.sql("DROP TABLE IF EXISTS lake_probe")
    spark.catalog.createTable("lake_probe", path=f"{folder}/lake", source="parquet")
    spark.catalog.recoverPartitions("lake_probe")
    return folder


def _rows(spark):
    return sorted(spark.table("lake_probe").collect(), key=str)


def test_merged_lake_holds_the_same_rows_in_fewer_files(spark, lake):
    rows = _rows(spark)
    earlier_reader = spark.table("lake_probe")
    found = {(r.month, r.files_before, r.files_after, r.trips, r.total_amount and float(r.total_amount))
             for r in lake_compaction(spark, "lake_probe", lake).collect()}
    assert found == {(1, 3, 1, 4, 16.5), (2, 1, 1, 1, 1.0)}
    assert _rows(spark) == rows and sorted(earlier_reader.collect(), key=str) == rows
    assert merge_small_files(spark, "lake_probe", lake, ["year", "month"]) == {(2020, 1): (1, 1), (2020, 2): (1, 1)}


def test_large_partitions_keep_as_many_files_as_their_size_needs(spark, lake):
    size = partition_files(spark.table("lake_probe"), ["year", "month"])[2020, 1][1]
    rows = _rows(spark)
    merged = merge_small_files(spark, "lake_probe", lake, ["year", "month"], target_bytes=size // 2 + 1)
    assert merged[2020, 1][0] == 3 and merged[2020, 1][1] <= 2 and _rows(spark) == rows


def test_a_run_that_stops_before_the_switch_changes_nothing(spark, lake, monkeypatch):
    rows = _rows(spark)
    monkeypatch.setattr(compaction, "sorted", lambda keys: 1 / 0, raising=False)
    with pytest.raises(ZeroDivisionError):
        merge_small_files(spark, "lake_probe", lake, ["year", "month"])
    monkeypatch.undo()
    assert _rows(spark) == rows
    assert merge_small_files(spark, "lake_probe", lake, ["year", "month"])[2020, 1] == (3, 1) and _rows(spark) == rows
