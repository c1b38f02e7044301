"""Hourly pickups expected per zone and service in the coming week, beside what happened.

Most zones see few pickups in any one hour, so their own past hours say little.  Each hour's
past count is therefore pulled towards what the zone's overall demand and the weekly profile of
its service lead one to expect; busy hours keep more of their own pattern.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.plans.build import ModelBuild
from fareline.plans.core import known_zones
from fareline.session import run_folder

SERVICES = ["Green", "Yellow", "FHV"]
WEEK_HOURS = 168
HISTORY_WEEKS = 8
# The expected count weighs as much as this many weeks of an hour's own counts.
PROFILE_WEEKS = 8
FORECAST_START = datetime(2021, 12, 1)


def zone_demand_forecast(trips: DataFrame, zones: DataFrame, start: datetime) -> DataFrame:
    """Forecast the seven days from ``start`` from the eight weeks before it.

    Reads ``service_type``, ``pickup_locationid`` and ``pickup_datetime`` of trips.  Returns a row per
    service, known zone and hour, with ``forecast`` and ``actual``; both are 0 where nothing is known.
    """
    first, end = start - timedelta(weeks=HISTORY_WEEKS), start + timedelta(weeks=1)
    began = F.lit(first).cast("timestamp_ntz")
    hours = F.floor((F.col("pickup_datetime") - began).cast("decimal(24,6)") / 3600)
    past = F.col("pickup_datetime") < F.lit(start).cast("timestamp_ntz")
    counts = (trips.where((F.col("pickup_datetime") >= began)
                          & (F.col("pickup_datetime") < F.lit(end).cast("timestamp_ntz")))
              .groupBy("service_type", F.col("pickup_locationid").cast("int").alias("LocationID"),
                       (hours % WEEK_HOURS).cast("int").alias("hour"))
              .agg(F.count_if(past).alias("before"), F.count_if(~past).alias("actual")))
    grid = (known_zones(zones).select(F.col("locationid").cast("int").alias("LocationID")).distinct()
            .withColumn("service_type", F.explode(F.array(*map(F.lit, SERVICES))))
            .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1)))))
    filled = (grid.join(counts, ["service_type", "LocationID", "hour"], "left")
              .fillna(0, ["before", "actual"]))

    # From here on there are 168 rows per service and zone, however many trips there are.
    def total(*keys: str):
        return F.sum("before").over(Window.partitionBy(*keys))

    expected = (total("service_type", "LocationID") * total("service_type", "hour")
                / F.nullif(total("service_type"), F.lit(0)) / HISTORY_WEEKS)
    forecast = (F.col("before") + PROFILE_WEEKS * expected) / (HISTORY_WEEKS + PROFILE_WEEKS)
    pickup_hour = F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))
    return filled.select("service_type", "LocationID", pickup_hour.alias("pickup_hour"),
                         F.coalesce(forecast, F.lit(0.0)).cast("double").alias("forecast"), "actual")


def run_zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickups per zone and service in the first week of December 2021."""
    build = ModelBuild(spark, data_dir, run_folder(spark, "zone_demand_forecast"), store_models=False)
    columns = ["service_type", "pickup_locationid", "pickup_datetime"]
    trips = build.fact_trips().select(*columns).unionByName(build.fact_fhv_trips().select(*columns))
    return zone_demand_forecast(trips, build.dim_zones(), FORECAST_START)
