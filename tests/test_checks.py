"""The check suite, the model build, test mode, reports and the two UDF surfaces."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from fareline.functions.udfs import register_payment_label_function, trip_duration_hours_udf
from fareline.plans import quality, staging
from fareline.plans.build import BuildFailed, ModelBuild


def test_test_mode_caps_staging_at_100_rows(spark, small_dir):
    full = staging.run_stg_green_tripdata(spark, small_dir)
    capped = staging.run_staging_test_run(spark, small_dir)
    n = full.count()
    assert capped.count() == min(100, n)
    assert capped.select("tripid").distinct().count() == capped.count()
    assert capped.exceptAll(full).count() == 0
    first = [r.tripid for r in full.orderBy("tripid").limit(100).collect()]
    assert sorted(r.tripid for r in capped.collect()) == first
    assert staging.run_staging_test_run(spark, small_dir, test_run=False).count() == n


def test_error_level_failure_stops_dependent_models(spark, small_dir):
    # A made-up dropoff id that no zone has makes the error-level green check fail.
    build = ModelBuild(spark, small_dir, tempfile.mkdtemp(prefix="build-"))
    raw = build.raw("green_tripdata")
    broken = raw.withColumn("DOLocationID", F.when(F.col("VendorID").isNotNull(), F.lit(999))
                            .otherwise(F.col("DOLocationID")))
    build._models["stg_green_tripdata"] = staging.stage_green(broken)
    spark.sql("DROP TABLE IF EXISTS dim_monthly_zone_revenue")
    with pytest.raises(BuildFailed) as failure:
        build.build_all()
    assert [(r["model"], r["column_name"]) for r in failure.value.failed] == [
        ("stg_green_tripdata", "dropoff_locationid")]
    assert "fact_trips" not in build._models
    assert "dim_monthly_zone_revenue" not in build._models
    assert "fact_fhv_trips" in build._models


def test_checks_find_planted_violations(spark):
    trips = spark.createDataFrame(
        [("a", 1, 7), ("a", 2, 999), (None, 9, None), ("b", None, 264)],
        "tripid string, payment_type bigint, pickup_locationid bigint")
    zones = spark.createDataFrame([(7,), (264,)], "LocationID bigint")
    assert quality.check_unique(trips, "tripid").count() == 1
    assert quality.check_not_null(trips, "tripid").count() == 1
    assert quality.check_relationships(trips, "pickup_locationid", zones, "LocationID").count() == 1
    assert quality.check_accepted_values(trips, "payment_type", [1, 2]).count() == 1


def test_duration_udf_and_sql_label_function(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 1, 1, 0, 0), dt.datetime(2019, 1, 1, 0, 1, 40))],
                               "s timestamp_ntz, e timestamp_ntz")
    hours = df.select(trip_duration_hours_udf("s", "e").alias("h")).first().h
    assert abs(hours - 100 / 3600) < 1e-6
    name = register_payment_label_function(spark)
    labels = spark.sql(f"SELECT {name}(CAST(1 AS BIGINT)) a, {name}(CAST(9 AS BIGINT)) b").first()
    assert (labels.a, labels.b) == ("Credit card", None)
