"""Column functions on hand-made values, including odd ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fareline.functions import columns as C


def _one(spark, expr, ddl, value):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("v")).first().v


def test_trip_key_of_vendor_and_pickup(spark):
    df = spark.createDataFrame([(1.0, dt.datetime(2019, 1, 1))], "v double, t timestamp_ntz")
    key = df.select(C.trip_key(C.code_to_bigint("v"), "t").alias("k")).first().k
    assert key == "8be38d814d15deab325cf2239c8b336d"


def test_null_key_part_is_empty_text(spark):
    df = spark.createDataFrame([(None, dt.datetime(2019, 1, 1))], "b string, t timestamp_ntz")
    key = df.select(C.trip_key("b", "t").alias("k")).first().k
    import hashlib
    assert key == hashlib.md5(b"-2019-01-01 00:00:00").hexdigest()


@pytest.mark.parametrize("value,expected", [(1.0, 1), (2.5, 3), (-2.5, -3), (float("nan"), None),
                                            (None, None), (float("inf"), None)])
def test_codes_round_half_away_from_zero(spark, value, expected):
    assert _one(spark, C.code_to_bigint("x"), "x double", value) == expected


def test_money_keeps_cents(spark):
    assert _one(spark, C.to_money("x"), "x double", 1.55) == Decimal("1.550000000")


def test_payment_labels(spark):
    df = spark.createDataFrame([(i,) for i in [None, 0, 1, 2, 3, 4, 5, 6, 9]], "p bigint")
    labels = [r.l for r in df.select(C.payment_label("p").alias("l")).collect()]
    assert labels == [None, None, "Credit card", "Cash", "No charge", "Dispute", "Unknown",
                      "Voided trip", None]


def test_wall_clock_in_a_daylight_saving_gap(spark):
    # 02:30 on 2019-03-10 does not exist on New York's clock; wall-clock values must not move.
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2019, 3, 10, 2, 30), dt.datetime(2019, 3, 10, 1, 30),
                                     dt.datetime(2019, 3, 10, 2, 30))],
                                   "t timestamp_ntz, a timestamp_ntz, b timestamp_ntz")
        row = df.select(C.timestamp_text("t").alias("text"), C.trunc_day("t").alias("day"),
                        C.duration_hours("a", "b").alias("h"), C.month_text("t").alias("m")).first()
        assert row.text == "2019-03-10 02:30:00"
        assert row.day == dt.datetime(2019, 3, 10)
        assert row.h == 1.0
        assert row.m == "2019-03"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_durations(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 1, 1, 0, 0, 0), dt.datetime(2019, 1, 1, 0, 1, 40)),
                                (dt.datetime(2019, 1, 2), dt.datetime(2019, 1, 1)),
                                (dt.datetime(2019, 1, 2), None)],
                               "s timestamp_ntz, e timestamp_ntz")
    hours = [r.h for r in df.select(C.duration_hours("s", "e").alias("h")).collect()]
    assert hours == [100 / 3600, -24.0, None]


def test_month_and_day_truncation(spark):
    row = spark.createDataFrame([(dt.datetime(2019, 2, 28, 23, 59, 59),)], "t timestamp_ntz").select(
        C.trunc_month("t").alias("m"), C.trunc_day("t").alias("d"), C.month_start("t").alias("s")).first()
    assert (row.m, row.d, row.s) == (dt.datetime(2019, 2, 1), dt.datetime(2019, 2, 28), dt.date(2019, 2, 1))


def test_decimal_mean_is_exact_sum_over_count(spark):
    df = spark.createDataFrame([(Decimal("0.1"),), (Decimal("0.2"),), (None,)], "x decimal(38,9)")
    assert df.agg(C.decimal_mean("x").alias("m")).first().m == pytest.approx(0.15)
    assert df.where(F.col("x").isNull()).agg(C.decimal_mean("x").alias("m")).first().m is None
