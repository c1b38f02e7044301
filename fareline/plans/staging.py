"""Staging models: typed, deduplicated trips with a trip key.

Green and yellow trips drop rows without a vendor and keep one row per
(vendor, pickup time); FHV trips keep one row per (dispatching base, pickup
time) and filter nothing.  The surviving row of a key is the first by the
other output columns (ascending, nulls last), so the result does not depend on
input order.  Staged models are published as views, evaluated on read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.columns import code_to_bigint, payment_label, to_money, trip_key
from fareline.operators.dedup import first_per_key
from fareline.operators.topk import row_limit
from fareline.schemas import (
    GREEN, MONEY, STAGED_FHV_COLUMNS, STAGED_TAXI_COLUMNS, YELLOW, ServiceSpec, column_named,
)
from fareline.sinks.tables import publish_view
from fareline.sources.tables import read_table

# Rows kept by a staging model in test mode.
TEST_RUN_ROWS = 100

# Output columns that never decide between rows of one key: the key itself and what follows
# from other columns.
_TAXI_KEY = ("tripid", "vendorid", "pickup_datetime", "payment_type_description")
_FHV_KEY = ("tripid", "pickup_datetime", "dispatching_base_num")


# Hidden columns that carry a raw deduplication key next to the staged columns.
TAXI_KEY_COLUMNS = ["__vendor_key", "__pickup_key"]
FHV_KEY_COLUMNS = ["__base_key", "__pickup_key"]
TAXI_ORDER = [c for c in STAGED_TAXI_COLUMNS if c not in _TAXI_KEY]
FHV_ORDER = [c for c in STAGED_FHV_COLUMNS if c not in _FHV_KEY]


def typed_taxi_trips(raw: DataFrame, spec: ServiceSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Green or yellow trips with a vendor, typed but not yet deduplicated.

    Returns the columns in ``keep``, the raw key columns ``TAXI_KEY_COLUMNS`` and the staged
    columns, except the trip key and the payment label.  Those follow from the others, so staging adds them after the
    deduplication shuffle.

    Rows of one pickup time come together here, as recorded: that is half as wide as typed, and
    deduplication then sorts one shuffle partition at a time instead of a whole split of the input.
    """
    staged = raw.where(F.col("VendorID").isNotNull()).repartition(spec.pickup).select(
        *keep,
        F.col("VendorID").alias("__vendor_key"),
        F.col(spec.pickup).alias("__pickup_key"),
        code_to_bigint("VendorID").alias("vendorid"),
        code_to_bigint("RatecodeID").alias("ratecodeid"),
        code_to_bigint("PULocationID").alias("pickup_locationid"),
        code_to_bigint("DOLocationID").alias("dropoff_locationid"),
        F.col(spec.pickup).cast("timestamp_ntz").alias("pickup_datetime"),
        F.col(spec.dropoff).cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        code_to_bigint("passenger_count").alias("passenger_count"),
        to_money("trip_distance").alias("trip_distance"),
        (code_to_bigint("trip_type") if spec.has_trip_type
         else F.lit(1).cast("bigint")).alias("trip_type"),
        to_money("fare_amount").alias("fare_amount"),
        to_money("extra").alias("extra"),
        to_money("mta_tax").alias("mta_tax"),
        to_money("tip_amount").alias("tip_amount"),
        to_money("tolls_amount").alias("tolls_amount"),
        (to_money("ehail_fee") if spec.has_ehail_fee
         else F.lit(0).cast(MONEY)).alias("ehail_fee"),
        to_money("improvement_surcharge").alias("improvement_surcharge"),
        to_money("total_amount").alias("total_amount"),
        code_to_bigint("payment_type").alias("payment_type"),
        to_money("congestion_surcharge").alias("congestion_surcharge"),
    )
    return staged


def first_keys(typed: DataFrame, keys: list[str], trip: Column) -> DataFrame:
    """The rows of the first ``TEST_RUN_ROWS`` deduplication keys, by trip key.

    Only the key columns of all rows are read to choose them.
    """
    names = [f"__first{i}" for i in range(len(keys))]
    distinct = typed.select(*keys).distinct().withColumn("__trip", trip)
    chosen = row_limit(distinct, TEST_RUN_ROWS, ["__trip", *keys]).select(*keys).toDF(*names)
    same = [F.col(key).eqNullSafe(F.col(name)) for key, name in zip(keys, names)]
    return typed.join(F.broadcast(chosen), same, "left_semi")


def stage_taxi_trips(raw: DataFrame, spec: ServiceSpec, test_run: bool = False) -> DataFrame:
    """Stage green or yellow trips (22 columns, one row per vendor and pickup time)."""
    typed = typed_taxi_trips(raw, spec)
    if test_run:
        typed = first_keys(typed, TAXI_KEY_COLUMNS,
                           trip_key(code_to_bigint("__vendor_key"), "__pickup_key"))
    return (first_per_key(typed, TAXI_KEY_COLUMNS, TAXI_ORDER)
            .withColumns({"tripid": trip_key("vendorid", "pickup_datetime"),
                          "payment_type_description": payment_label("payment_type")})
            .select(*STAGED_TAXI_COLUMNS))


def stage_fhv_trips(raw: DataFrame, test_run: bool = False) -> DataFrame:
    """Stage FHV trips (8 columns, one row per base and pickup time, nothing filtered)."""
    # As with taxi trips, rows of one pickup time come together before they are sorted.
    typed = raw.repartition("pickup_datetime").select(
        F.col("dispatching_base_num").alias("__base_key"),
        F.col("pickup_datetime").alias("__pickup_key"),
        code_to_bigint("PULocationID").alias("pickup_locationid"),
        code_to_bigint("DOLocationID").alias("dropoff_locationid"),
        F.col("pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col(column_named(raw.columns, "dropoff_datetime")).cast("timestamp_ntz")
        .alias("dropoff_datetime"),
        F.col("SR_Flag").cast("string").alias("sr_flag"),
        F.col("dispatching_base_num").cast("string").alias("dispatching_base_num"),
        F.col("Affiliated_base_number").cast("string").alias("affiliated_base_number"),
    )
    if test_run:
        typed = first_keys(typed, FHV_KEY_COLUMNS, trip_key("__base_key", "__pickup_key"))
    return (first_per_key(typed, FHV_KEY_COLUMNS, FHV_ORDER)
            .withColumn("tripid", trip_key("dispatching_base_num", "pickup_datetime"))
            .select(*STAGED_FHV_COLUMNS))


def stage_green(raw: DataFrame, test_run: bool = False) -> DataFrame:
    """Green staging: vendor required, trip type and e-hail fee as recorded."""
    return stage_taxi_trips(raw, GREEN, test_run)


def stage_yellow(raw: DataFrame, test_run: bool = False) -> DataFrame:
    """Yellow staging: vendor required, trip type 1 and e-hail fee 0 on every row."""
    return stage_taxi_trips(raw, YELLOW, test_run)


def run_stg_green_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the green staging view over ``green_tripdata`` and read it."""
    return publish_view(stage_green(read_table(spark, data_dir, "green_tripdata")),
                        "stg_green_tripdata")


def run_stg_yellow_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yellow staging view over ``yellow_tripdata`` and read it."""
    return publish_view(stage_yellow(read_table(spark, data_dir, "yellow_tripdata")),
                        "stg_yellow_tripdata")


def run_stg_fhv_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the FHV staging view over ``fhv_tripdata`` and read it."""
    return publish_view(stage_fhv_trips(read_table(spark, data_dir, "fhv_tripdata")),
                        "stg_fhv_tripdata")


def run_staging_test_run(spark: SparkSession, data_dir: str, test_run: bool = True) -> DataFrame:
    """Green staging in test mode: at most 100 rows, the first by trip key."""
    return stage_green(read_table(spark, data_dir, "green_tripdata"), test_run=test_run)
