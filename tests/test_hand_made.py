"""Rollups and loads against rows written out by hand."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from fareline.plans import marts

T = dt.datetime(2019, 5, 5, 10, 0, 0)
FACTS = ("service_type string, tripid string, pickup_locationid long, dropoff_locationid long, "
         "pickup_zone string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
         "total_amount decimal(38,9), congestion_surcharge decimal(38,9)")


def fact(pickup=1, dropoff=2, minutes=10, total=5, surcharge=None, service="Yellow"):
    return (service, "id", pickup, dropoff, f"zone {pickup}", T, T + dt.timedelta(minutes=minutes),
            None if total is None else Decimal(total),
            None if surcharge is None else Decimal(surcharge))


def test_outliers_use_the_exact_median_of_busy_pairs(spark):
    # 20,001 trips of one pair last 1 to 20,001 minutes: the median is 10,001.
    facts = spark.range(1, 20002).selectExpr(
        "'Yellow' AS service_type", "string(id) AS tripid", "1L AS pickup_locationid",
        "2L AS dropoff_locationid", "timestamp_ntz'2019-05-05 10:00:00' AS pickup_datetime",
        "timestamp_ntz'2019-05-05 10:00:00' + make_dt_interval(0, 0, int(id)) AS dropoff_datetime")
    rows = marts.zone_pair_duration_outliers(facts, factor=1.5).collect()
    assert {row.pair_median_minutes for row in rows} == {10001.0}
    assert sorted(int(row.tripid) for row in rows) == list(range(15002, 20002))


def test_congestion_surcharge_coverage(spark):
    facts = spark.createDataFrame(
        [fact(surcharge=s) for s in ("2.5", "0", "-2.5", None)] + [fact(pickup=3, surcharge="2.5")],
        FACTS)
    month = dt.datetime(2019, 5, 1)
    assert sorted(map(tuple, marts.congestion_surcharge_coverage(facts).select(
        "pickup_locationid", "revenue_month", "pickup_zone", "trips", "charged_trips",
        "unrecorded_trips", "charged_share").collect())) == [
            (1, month, "zone 1", 4, 1, 1, 0.25), (3, month, "zone 3", 1, 1, 0, 1.0)]


def test_airport_trip_revenue_counts_a_trip_between_airports_once(spark):
    zones = spark.createDataFrame([(1, "Airports"), (2, "Airfield"), (3, "Boro Zone")],
                                  "locationid long, service_zone string")
    facts = spark.createDataFrame([fact(1, 2, total=7), fact(3, 1, total=-2), fact(3, 3),
                                   fact(2, 3, total=None, service="Green")], FACTS)
    fhv = spark.createDataFrame([fact(3, 2)], FACTS)
    month = dt.datetime(2019, 5, 1)
    assert sorted(map(tuple, marts.airport_trip_revenue(facts, fhv, zones).collect())) == [
        ("FHV", month, 1, None), ("Green", month, 1, None), ("Yellow", month, 2, Decimal(5))]
