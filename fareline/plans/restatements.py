"""How monthly revenue changed as files arrived late.

A month's revenue is final only once all files with its trips have arrived.  A late file adds
trips, and it can also displace one, as staging keeps the first row per vendor and pickup
time.  Instead of building the revenue anew for every past date, each row gets the span of
time in which it counted; revenue at any date is then a running sum over where spans begin
and end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.columns import trunc_month
from fareline.operators.dedup import first_per_key
from fareline.operators.joins import broadcast_bounded, join_two_roles
from fareline.plans.core import dim_zones, known_zones
from fareline.plans.staging import TAXI_KEY_COLUMNS, TAXI_ORDER, typed_taxi_trips
from fareline.schemas import GREEN, YELLOW
from fareline.sources.csv_lines import (
    GREEN_TYPED, YELLOW_TYPED, bind_by_header, lines_of_files, lines_with_header, loadable,
)
from fareline.sources.tables import read_table, zone_seed

SERVICES = {"green": (GREEN, GREEN_TYPED), "yellow": (YELLOW, YELLOW_TYPED)}


def known_files(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Green and yellow files that have lines, each with the first month start at which it was known."""
    month_after = F.add_months(F.trunc(F.min("arrived_at").cast("date"), "month"), 1)
    return (arrivals.where(F.col("file_name").rlike("^(green|yellow)_") & F.col("arrived_at").isNotNull())
            .groupBy("file_name").agg(month_after.alias("known_at"))
            .join(lines.select("file_name").distinct(), "file_name", "left_semi"))


def counted_spans(typed: DataFrame) -> DataFrame:
    """Rows that counted at some time, from ``known_at`` until before ``until`` (null: to this day).

    A row counts while it is the first of its key among the rows known.
    """
    # At most one row per key and month start is left, so a key's window stays small.
    firsts = first_per_key(typed, [*TAXI_KEY_COLUMNS, "known_at"], TAXI_ORDER)
    key = Window.partitionBy(*TAXI_KEY_COLUMNS)
    place = F.row_number().over(key.orderBy(*[F.col(c).asc_nulls_last() for c in TAXI_ORDER], "known_at"))
    in_time = key.orderBy("known_at")
    before = F.min("__place").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    return (firsts.withColumn("__place", place).withColumn("__before", before)
            .where("__before is null or __place < __before")
            .withColumn("until", F.lead("known_at").over(in_time)).drop("__place", "__before"))


def revenue_restatements(arrivals: DataFrame, lines: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per service and month, as known at the start of each later month.

    Returns ``known_at``, ``service_type``, ``revenue_month``, ``trips`` and ``total_amount`` for
    every month start after the first file became known, up to the one after the last did.
    """
    files = known_files(arrivals, lines).checkpoint()
    last = files.agg(F.max("known_at")).first()[0]
    zones = known_zones(dim_zones(zone_seed(zones)))
    spans = None
    for service, (spec, columns) in SERVICES.items():
        own = files.where(F.col("file_name").startswith(f"{service}_"))
        data = lines_with_header(lines_of_files(lines, own))
        rows = (bind_by_header(data.where(loadable(data)), columns, keep=["file_name"])
                .join(broadcast_bounded(own), "file_name"))
        counted = (counted_spans(typed_taxi_trips(rows, spec, keep=["known_at"]))
                   .select("known_at", "until", F.lit(spec.service_type).alias("service_type"), "pickup_datetime",
                           "pickup_locationid", "dropoff_locationid", "total_amount"))
        spans = counted if spans is None else spans.unionByName(counted)

    ends = F.explode(F.array(F.struct("known_at", F.lit(1).alias("sign")),
                             F.struct(F.col("until").alias("known_at"), F.lit(-1).alias("sign"))))
    signed = F.when(F.col("sign") < 0, -F.col("total_amount")).otherwise(F.col("total_amount"))
    changes = (join_two_roles(spans, zones)
               .select("service_type", trunc_month("pickup_datetime").alias("revenue_month"), "total_amount",
                       ends.alias("at")).select("*", "at.*").where("known_at is not null")
               .groupBy("service_type", "revenue_month", "known_at")
               .agg(F.sum("sign").alias("trips"), F.sum(signed).alias("amount"),
                    F.sum(F.when(F.col("total_amount").isNotNull(), F.col("sign"))).alias("amounts")))
    # A change holds at every later month start; there are few months, so few rows.
    later = F.explode(F.sequence("known_at", F.lit(last).cast("date"), F.expr("interval 1 month")))
    return (changes.withColumn("known_at", later)
            .groupBy(F.col("known_at").cast("timestamp_ntz").alias("known_at"), "service_type", "revenue_month")
            .agg(F.sum("trips").alias("trips"), F.when(F.sum("amounts") > 0, F.sum("amount"))
                 .cast("decimal(38,9)").alias("total_amount"))
            .where("trips > 0"))


def run_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each month's revenue at the start of every later month."""
    return revenue_restatements(*[read_table(spark, data_dir, name)
                                  for name in ("file_arrivals", "trip_csv_lines", "taxi_zone_lookup")])
