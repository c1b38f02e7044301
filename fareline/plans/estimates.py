"""Estimates over whole tables: distinct bases, duration quantiles and busy pickup zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.columns import duration_minutes, month_start
from fareline.operators.approx import approx_distinct, approx_quantiles
from fareline.schemas import RAW_TRIP_TABLES
from fareline.sources.tables import read_table

# Share of a service's trips that makes a pickup zone a heavy hitter.
HEAVY_HITTER_SHARE = 0.02


def approx_distinct_bases_by_month(fhv: DataFrame) -> DataFrame:
    """Estimated distinct dispatching bases per pickup month, with the exact row count."""
    based = fhv.where(F.col("dispatching_base_num").isNotNull())
    return (based.groupBy(month_start("pickup_datetime").alias("pickup_month"))
            .agg(approx_distinct("dispatching_base_num").alias("approx_bases"),
                 F.count(F.lit(1)).cast("bigint").alias("exact_rows")))


def approx_trip_duration_quantiles(staged: DataFrame) -> DataFrame:
    """Estimated median and 95th-percentile duration (minutes) per service and month."""
    timed = staged.where(F.col("pickup_datetime").isNotNull()
                         & F.col("dropoff_datetime").isNotNull())
    q = approx_quantiles(duration_minutes("pickup_datetime", "dropoff_datetime"), [0.5, 0.95])
    return (timed.groupBy("service_type", month_start("pickup_datetime").alias("pickup_month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("trips"), q.alias("__q"))
            .select("service_type", "pickup_month", "trips",
                    F.col("__q")[0].cast("double").alias("p50_minutes"),
                    F.col("__q")[1].cast("double").alias("p95_minutes")))


def heavy_pickup_zones(trips: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Pickup ids holding at least ``share`` of a service's trips, with their counts.

    ``trips`` has ``service_type`` and ``PULocationID``.  Location ids are a
    small domain, so counting them exactly costs one partial aggregation (a few
    hundred rows per task) and gives counts with no error; the service totals
    come from the same counts.
    """
    counts = (trips.groupBy("service_type", "PULocationID")
              .agg(F.count(F.lit(1)).cast("bigint").alias("approx_trips")))
    total = F.sum("approx_trips").over(Window.partitionBy("service_type"))
    return (counts.withColumn("__n", total)
            .where(F.col("approx_trips") >= F.lit(share) * F.col("__n"))
            .select("service_type", F.col("PULocationID").cast("bigint"), "approx_trips"))


def run_approx_distinct_bases_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_bases_by_month(read_table(spark, data_dir, "fhv_tripdata"))


def run_approx_trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from fareline.plans.marts import staged_trips_job

    return approx_trip_duration_quantiles(
        staged_trips_job(spark, data_dir, "approx_trip_duration_quantiles"))


def run_approx_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [read_table(spark, data_dir, table).select(
                 F.lit(service).alias("service_type"),
                 F.col("PULocationID").cast("bigint").alias("PULocationID"))
             for service, table, _, _ in RAW_TRIP_TABLES]
    trips = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return heavy_pickup_zones(trips)
