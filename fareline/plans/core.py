"""Core models: the zone dimension, the two trip facts and monthly zone revenue.

Facts keep only trips whose pickup and dropoff zones are both known (a zone of
the dimension whose borough is not ``Unknown``).  The dimension is small and
bounded, so both joins use one size-checked broadcast and the facts are built
without shuffling the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.columns import decimal_mean, trunc_month
from fareline.operators.joins import join_two_roles
from fareline.schemas import FACT_FHV_COLUMNS, FACT_TRIP_COLUMNS, REVENUE_SUMS, ZONE_COLUMNS


def dim_zones(seed: DataFrame) -> DataFrame:
    """All zones; the service zone label ``Boro`` becomes ``Green`` wherever it occurs."""
    return seed.select(
        F.col("locationid").cast("bigint").alias("locationid"),
        F.col("borough").alias("borough"),
        F.col("zone").alias("zone"),
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    ).select(*ZONE_COLUMNS)


def known_zones(zones: DataFrame) -> DataFrame:
    """Zones a fact may point at: those whose borough is not ``Unknown``."""
    return zones.where(F.col("borough") != F.lit("Unknown"))


def fact_trips(stg_green: DataFrame, stg_yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Green and yellow trips stacked and tagged, with zones at both ends (27 columns).

    A trip key may occur once per service; the fact's key is (service_type, tripid).
    """
    trips = (stg_green.withColumn("service_type", F.lit("Green"))
             .unionByName(stg_yellow.withColumn("service_type", F.lit("Yellow"))))
    return join_two_roles(trips, known_zones(zones)).select(*FACT_TRIP_COLUMNS)


def fact_fhv_trips(stg_fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """FHV trips tagged ``FHV``, with zones at both ends (13 columns)."""
    trips = stg_fhv.withColumn("service_type", F.lit("FHV"))
    return join_two_roles(trips, known_zones(zones)).select(*FACT_FHV_COLUMNS)


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, month and service.

    Zones that share a name share a row.  Sums skip nulls and are null when a
    group has no values; means are the exact decimal sum over the non-null
    count, as a double.  Spark aggregates partially before the shuffle, so
    only one small row per group and task crosses the network.
    """
    sums = [F.sum(column).alias(name) for name, column in REVENUE_SUMS]
    return (facts
            .groupBy(F.col("pickup_zone").alias("revenue_zone"),
                     trunc_month("pickup_datetime").alias("revenue_month"),
                     F.col("service_type"))
            .agg(*sums,
                 F.count(F.lit(1)).cast("bigint").alias("total_monthly_trips"),
                 F.avg("passenger_count").cast("double").alias("avg_monthly_passenger_count"),
                 decimal_mean("trip_distance").alias("avg_monthly_trip_distance")))
