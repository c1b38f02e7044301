"""Hand-built rows for the semantic edge cases of staging, facts, revenue and top-k answers.

Every row here is made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from fareline.plans.core import dim_zones, fact_trips, monthly_zone_revenue
from fareline.plans.questions import top_pickup_zone, top_pickup_zone_sql
from fareline.plans.staging import stage_fhv_trips, stage_green, stage_yellow
from fareline.schemas import GREEN_RAW_COLUMNS, YELLOW_RAW_COLUMNS

T0 = dt.datetime(2019, 1, 1, 0, 0, 0)

GREEN_DDL = ", ".join(
    f"{c} {'timestamp_ntz' if 'datetime' in c else 'string' if c == 'store_and_fwd_flag' else 'bigint' if c.endswith('LocationID') else 'double'}"
    for c in GREEN_RAW_COLUMNS)
YELLOW_DDL = ", ".join(
    f"{c} {'timestamp_ntz' if 'datetime' in c else 'string' if c == 'store_and_fwd_flag' else 'bigint' if c.endswith('LocationID') else 'double'}"
    for c in YELLOW_RAW_COLUMNS)


def green_row(vendor=1.0, pickup=T0, pu=1, do=2, fare=10.0, ehail=None, total=12.0, pt=1.0, pc=1.0):
    values = dict(VendorID=vendor, lpep_pickup_datetime=pickup,
                  lpep_dropoff_datetime=pickup + dt.timedelta(minutes=10), store_and_fwd_flag="N",
                  RatecodeID=1.0, PULocationID=pu, DOLocationID=do, passenger_count=pc,
                  trip_distance=1.5, fare_amount=fare, extra=0.5, mta_tax=0.5, tip_amount=1.0,
                  tolls_amount=0.0, ehail_fee=ehail, improvement_surcharge=0.3, total_amount=total,
                  payment_type=pt, trip_type=1.0, congestion_surcharge=None)
    return tuple(values[c] for c in GREEN_RAW_COLUMNS)


def yellow_row(vendor=1.0, pickup=T0, pu=1, do=2, total=12.0):
    values = dict(VendorID=vendor, tpep_pickup_datetime=pickup,
                  tpep_dropoff_datetime=pickup + dt.timedelta(minutes=10), passenger_count=1.0,
                  trip_distance=1.5, RatecodeID=1.0, store_and_fwd_flag="N", PULocationID=pu,
                  DOLocationID=do, payment_type=1.0, fare_amount=10.0, extra=0.5, mta_tax=0.5,
                  tip_amount=1.0, tolls_amount=0.0, improvement_surcharge=0.3, total_amount=total,
                  congestion_surcharge=2.5)
    return tuple(values[c] for c in YELLOW_RAW_COLUMNS)


def zones(spark):
    rows = [(1, "Alpha", "Zone 1", "Yellow Zone"), (2, "Beta", "Zone 2", "Boro Zone"),
            (56, "Beta", "Twin", "Boro Zone"), (57, "Beta", "Twin", "Boro Zone"),
            (264, "Unknown", "NV", "N/A"), (265, "Unknown", "NA", "N/A")]
    seed = spark.createDataFrame(rows, "locationid int, borough string, zone string, service_zone string")
    return dim_zones(seed)


def test_dedup_keeps_the_same_row_whatever_the_input_order(spark):
    rows = [green_row(fare=12.0), green_row(fare=10.0), green_row(fare=11.0)]
    for ordered in (rows, list(reversed(rows))):
        staged = stage_green(spark.createDataFrame(ordered, GREEN_DDL).repartition(3)).collect()
        assert [float(r.fare_amount) for r in staged] == [10.0]


def test_null_vendor_dropped_and_null_fhv_base_kept_as_one_group(spark):
    assert stage_green(spark.createDataFrame([green_row(vendor=None)], GREEN_DDL)).count() == 0
    fhv = spark.createDataFrame(
        [(None, T0, None, 1, 2, None, "B1"), (None, T0, None, 3, 4, None, "B2")],
        "dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz, "
        "PULocationID int, DOLocationID int, SR_Flag string, Affiliated_base_number string")
    staged = stage_fhv_trips(fhv).collect()
    assert len(staged) == 1 and staged[0].tripid is not None and staged[0].pickup_locationid == 1


def test_same_key_in_both_services_gives_two_fact_rows(spark):
    z = zones(spark)
    facts = fact_trips(stage_green(spark.createDataFrame([green_row()], GREEN_DDL)),
                       stage_yellow(spark.createDataFrame([yellow_row()], YELLOW_DDL)), z).collect()
    assert sorted(r.service_type for r in facts) == ["Green", "Yellow"]
    assert facts[0].tripid == facts[1].tripid


def test_unknown_null_and_orphan_zones_leave_the_facts(spark):
    z = zones(spark)
    rows = [green_row(pickup=T0 + dt.timedelta(seconds=i), pu=pu, do=do)
            for i, (pu, do) in enumerate([(None, 1), (264, 1), (1, 265), (999, 1), (1, 2)])]
    facts = fact_trips(stage_green(spark.createDataFrame(rows, GREEN_DDL)),
                       stage_yellow(spark.createDataFrame([], YELLOW_DDL)), z)
    assert [(r.pickup_locationid, r.dropoff_locationid) for r in facts.collect()] == [(1, 2)]


def test_zones_sharing_a_name_share_a_revenue_row_and_null_sums_stay_null(spark):
    z = zones(spark)
    green = spark.createDataFrame([green_row(pu=56, total=10.0),
                                   green_row(pickup=T0 + dt.timedelta(hours=1), pu=57, total=5.0)],
                                  GREEN_DDL)
    yellow = spark.createDataFrame([yellow_row(pu=56)], YELLOW_DDL)
    revenue = monthly_zone_revenue(fact_trips(stage_green(green), stage_yellow(yellow), z))
    rows = {r.service_type: r for r in revenue.collect()}
    assert rows["Green"].revenue_zone == "Twin" and rows["Green"].total_monthly_trips == 2
    assert float(rows["Green"].revenue_monthly_total_amount) == 15.0
    assert rows["Green"].revenue_monthly_ehail_fee is None
    assert float(rows["Yellow"].revenue_monthly_ehail_fee) == 0.0
    assert rows["Green"].revenue_monthly_congestion_surcharge is None


def test_top_zone_ties_and_null_ids(spark):
    lookup = spark.createDataFrame([(5, "B", "Five", "x"), (7, "B", "Seven", "x")],
                                   "LocationID int, Borough string, Zone string, service_zone string")
    schema = ("dispatching_base_num string, pickup_datetime timestamp_ntz, "
              "dropOff_datetime timestamp_ntz, PULocationID int, DOLocationID int, SR_Flag string, "
              "Affiliated_base_number string")
    tied = spark.createDataFrame([("B", T0, None, 7, None, None, None),
                                  ("B", T0, None, 5, None, None, None)], schema)
    assert [tuple(r) for r in top_pickup_zone(tied, lookup).collect()] == [(5, "Five", 1)]
    assert [r.Zone for r in top_pickup_zone_sql(spark, tied, lookup).collect()] == ["Five"]
    nulls = spark.createDataFrame([("B", T0, None, None, None, None, None)] * 3
                                  + [("B", T0, None, 7, None, None, None)], schema)
    assert [tuple(r) for r in top_pickup_zone(nulls, lookup).collect()] == [(7, "Seven", 1)]
    assert top_pickup_zone_sql(spark, nulls, lookup).count() == 0


def test_test_mode_keeps_first_hundred_trip_keys(spark):
    rows = [green_row(pickup=T0 + dt.timedelta(seconds=i)) for i in range(150)]
    staged = stage_green(spark.createDataFrame(rows, GREEN_DDL), test_run=True)
    full = stage_green(spark.createDataFrame(rows, GREEN_DDL))
    assert staged.count() == 100
    first = sorted(r.tripid for r in full.select("tripid").collect())[:100]
    assert sorted(r.tripid for r in staged.select("tripid").collect()) == first
    assert staged.select(F.count_distinct("tripid")).first()[0] == 100
