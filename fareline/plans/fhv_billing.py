"""What bases bill for FHV trips: monthly revenue, and an audit of trips against bills.

A trip and its billing entries share the dispatching base and the pickup time.  Entries
are summed per trip first, so a trip with corrections stays one trip.  The key includes
the pickup time, so a base with very many trips does not burden one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.columns import decimal_mean, month_start, to_money, trunc_month
from fareline.plans.build import ModelBuild
from fareline.schemas import MONEY
from fareline.session import run_folder
from fareline.sinks.tables import replace_table
from fareline.sources.tables import read_table

TRIP_KEY = ["dispatching_base_num", "pickup_datetime"]
# Billed amounts and the names of their monthly sums.
BILLED = {"fare_amount": "fare", "tolls_amount": "tolls_amount", "tip_amount": "tip_amount",
          "total_amount": "total_amount"}


def bills_per_trip(fares: DataFrame) -> DataFrame:
    """Sums of the billing entries of each base and pickup time, and their number, ``entries``."""
    sums = [F.sum(to_money(column)).cast(MONEY).alias(column) for column in [*BILLED, "trip_miles"]]
    return (fares.withColumn("pickup_datetime", F.col("pickup_datetime").cast("timestamp_ntz"))
            .groupBy(*TRIP_KEY).agg(*sums, F.count("*").alias("entries")))


def fhv_monthly_zone_revenue(fhv_facts: DataFrame, fares: DataFrame) -> DataFrame:
    """Billed revenue per pickup zone name and month.

    Trips without entries count but add no revenue; entries without a trip are left out.  The
    mean distance covers the trips that have one.
    """
    billed = fhv_facts.join(bills_per_trip(fares), TRIP_KEY, "left")
    sums = [F.sum(column).cast(MONEY).alias(f"revenue_monthly_{name}") for column, name in BILLED.items()]
    return (billed.groupBy(F.col("pickup_zone").alias("revenue_zone"),
                           trunc_month("pickup_datetime").alias("revenue_month"), "service_type")
            .agg(*sums, F.count("*").alias("total_monthly_trips"), F.count("entries").alias("billed_monthly_trips"),
                 decimal_mean("trip_miles").alias("avg_monthly_trip_distance")))


def fhv_billing_audit(stg_fhv: DataFrame, fares: DataFrame) -> DataFrame:
    """Per base and month: trips, those never billed, billing entries, and those without a trip.

    Bases are compared as written.  A trip without a base is never billed.
    """
    trips = stg_fhv.select(*TRIP_KEY, F.lit(True).alias("driven"))
    both = trips.join(bills_per_trip(fares), TRIP_KEY, "full_outer")
    driven, stray = F.col("driven").isNotNull(), F.col("driven").isNull()

    def entries(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("entries"))), F.lit(0))

    return (both.groupBy("dispatching_base_num", month_start("pickup_datetime").alias("bill_month"))
            .agg(F.count_if(driven).alias("trips"), F.count_if(driven & F.col("entries").isNull()).alias("unbilled_trips"),
                 entries(F.lit(True)).alias("entries"), entries(stray).alias("stray_entries"),
                 F.sum(F.when(stray, F.col("total_amount"))).cast(MONEY).alias("stray_amount")))


# ------------------------------------------------------------ jobs over a data folder

def run_fhv_monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store FHV revenue per zone and month as a replaced table."""
    build = ModelBuild(spark, data_dir, run_folder(spark, "fhv_monthly_zone_revenue"), store_models=False)
    revenue = fhv_monthly_zone_revenue(build.fact_fhv_trips(), read_table(spark, data_dir, "fhv_fares"))
    return replace_table(revenue, "fhv_monthly_zone_revenue", f"{build.folder}/fhv_monthly_zone_revenue")


def run_fhv_billing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored FHV trips against what their bases billed."""
    build = ModelBuild(spark, data_dir, run_folder(spark, "fhv_billing_audit"), store_models=False)
    return fhv_billing_audit(build.stg_fhv(), read_table(spark, data_dir, "fhv_fares"))
