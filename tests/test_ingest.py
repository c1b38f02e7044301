"""Ingestion jobs and file audits against their reference SQL, plus their write behaviour."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fareline.plans import file_audits
from fareline.sources.tables import read_table
from tests.support import assert_same_rows


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


GREEN_HEADER = ("VendorID,lpep_pickup_datetime,lpep_dropoff_datetime,store_and_fwd_flag,RatecodeID,"
                "PULocationID,DOLocationID,passenger_count,trip_distance,fare_amount,extra,mta_tax,"
                "tip_amount,tolls_amount,ehail_fee,improvement_surcharge,total_amount,payment_type,"
                "trip_type,congestion_surcharge")


def test_parsing_of_odd_lines(spark):
    # Made-up lines: a short line is padded, a long one skipped, '7.0' is a whole id, '1.5' is not.
    header = "a,PULocationID,fare_amount"
    lines = _lines(spark, [("green_tripdata_2019-01-000001.csv", 1, header),
                           ("green_tripdata_2019-01-000001.csv", 2, "x,7.0,1."),
                           ("green_tripdata_2019-01-000001.csv", 3, "y,1.5"),
                           ("green_tripdata_2019-01-000001.csv", 4, "z,3,-2.50,extra"),
                           ("green_tripdata_2019-01-000001.csv", 5, "")])
    from fareline.sources.csv_lines import parse_service_lines
    rows = parse_service_lines(lines, "green", [("PULocationID", "bigint"), ("fare_amount", "double"),
                                                ("ehail_fee", "double")])
    assert_same_rows([tuple(r) for r in rows.collect()], [(7, None, None), (None, None, None)])


def test_quarantine_reasons(spark):
    lines = _lines(spark, [("yellow_tripdata_2019-01-000001.csv", 1, "a,b,c"),
                           ("yellow_tripdata_2019-01-000001.csv", 2, "1,2"),
                           ("yellow_tripdata_2019-01-000001.csv", 3, "1,2,3,4"),
                           ("yellow_tripdata_2019-01-000001.csv", 4, ""),
                           ("yellow_tripdata_2019-01-000001.csv", 5, "1,2,3")])
    got = file_audits.malformed_lines(lines).select("line_no", "reason", "fields", "expected")
    assert_same_rows([tuple(r) for r in got.collect()],
                     [(2, "missing_fields", 2, 3), (3, "surplus_fields", 4, 3), (4, "empty", 1, 3)])


def test_text_line_count_counts_header_and_empty_lines(spark):
    lines = _lines(spark, [("f.csv", 1, "a"), ("f.csv", 2, ""), ("f.csv", 3, "x")])
    assert file_audits.text_line_count(lines).where(F.col("file_name") == "f.csv").first().lines == 3


def test_quarantine_and_loadable_lines_cover_every_data_line(spark, odd_dir):
    from fareline.sources.csv_lines import lines_with_header, loadable

    lines = read_table(spark, odd_dir, "trip_csv_lines")
    data = lines_with_header(lines)
    dropped = file_audits.malformed_lines(lines).where(F.col("reason") != "missing_fields").count()
    assert dropped + data.where(loadable(data)).count() == data.count()


def test_database_is_read_in_ranges_that_lose_no_row(spark):
    import uuid

    from fareline.sinks.tables import jdbc_read, jdbc_replace
    url = f"jdbc:derby:memory:ranges_{uuid.uuid4().hex[:8]};create=true"
    # Made-up times: before, on and after the edges, and none.
    times = ["2001-01-01 00:00:00", "2019-01-01 00:00:00", "2019-01-31 23:59:59",
             "2019-02-01 00:00:00", "2038-05-05 12:00:00", None, None]
    rows = spark.createDataFrame(list(enumerate(times)), "id int, at string")
    jdbc_replace(rows.withColumn("at", F.col("at").cast("timestamp_ntz")), url, "times")
    back = jdbc_read(spark, url, "times", None, '"at"', ["2019-02-01", "2019-01-01"])
    assert back.rdd.getNumPartitions() == 4
    assert sorted(r.id for r in back.collect()) == list(range(len(times)))
