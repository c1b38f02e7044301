"""Questions about trips and zones, with the answers' literals as default parameters.

Day filters are written as half-open timestamp ranges so they reach the
Parquet scan as pushed filters; top-k answers break ties explicitly so they
are repeatable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.columns import duration_hours, trunc_day
from fareline.operators.aggregates import count_rows
from fareline.operators.joins import broadcast_bounded
from fareline.operators.topk import top_k
from fareline.schemas import column_named
from fareline.sources.tables import read_table


def _day(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def wall_clock(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of a wall-clock time, built from text so no time zone applies."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def on_day(ts: Column | str, day: str | dt.date) -> Column:
    """``ts`` falls on ``day`` (wall clock): a half-open range that Parquet can prune on."""
    start = dt.datetime.combine(_day(day), dt.time())
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= wall_clock(start)) & (ts < wall_clock(start + dt.timedelta(days=1)))


# ------------------------------------------------------------ green trip questions

def same_day_trips(green: DataFrame, day: str = "2019-01-15") -> DataFrame:
    """Green trip records that start and end on ``day`` (no deduplication)."""
    return count_rows(green.where(on_day("lpep_pickup_datetime", day)
                                  & on_day("lpep_dropoff_datetime", day)))


def max_distance_by_day(green: DataFrame, days: Sequence[str] = (
        "2019-01-10", "2019-01-15", "2019-01-18", "2019-01-28")) -> DataFrame:
    """The longest trip distance on each listed pickup day that has pickups."""
    wanted = None
    for day in days:
        cond = on_day("lpep_pickup_datetime", day)
        wanted = cond if wanted is None else wanted | cond
    return (green.where(wanted)
            .groupBy(trunc_day("lpep_pickup_datetime").alias("pickup_day"))
            .agg(F.max("trip_distance").cast("double").alias("trip_distance")))


def trips_by_passenger_count(green: DataFrame, day: str = "2019-01-01",
                             counts: Sequence[int] = (2, 3)) -> DataFrame:
    """For each listed passenger count, the day's green trip records with it (0 when none)."""
    day_trips = green.where(on_day("lpep_pickup_datetime", day))
    wide = day_trips.agg(*[F.count_if(F.col("passenger_count") == F.lit(c)).alias(f"c{i}")
                           for i, c in enumerate(counts)])
    pairs = ", ".join(f"CAST({int(c)} AS BIGINT), c{i}" for i, c in enumerate(counts))
    return wide.select(F.expr(f"stack({len(counts)}, {pairs}) AS (passenger_count, trips)")).select(
        F.col("passenger_count").cast("bigint"), F.col("trips").cast("bigint"))


def top_tip_dropoff_zone(green: DataFrame, zones: DataFrame, pickup_id: int = 7) -> DataFrame:
    """The dropoff zone name with the largest single tip among trips from ``pickup_id``.

    Zones sharing a name form one group; a group whose tips are all null ranks
    last, and ties go to the name first in binary order.
    """
    lookup = broadcast_bounded(zones.select(F.col("LocationID").cast("bigint").alias("__id"),
                                            F.col("Zone").alias("dropoff_zone")))
    known_pickup = lookup.select(F.col("__id").alias("__pickup_id"))
    trips = (green.where(F.col("PULocationID") == F.lit(pickup_id))
             .join(known_pickup, F.col("PULocationID") == F.col("__pickup_id"), "left_semi")
             .join(lookup, F.col("DOLocationID") == F.col("__id"), "inner"))
    per_zone = trips.groupBy("dropoff_zone").agg(F.max("tip_amount").cast("double").alias("max_tip"))
    return top_k(per_zone, [F.col("max_tip").desc_nulls_last(), F.col("dropoff_zone").asc()], 1)


TOP_TIP_DROPOFF_ZONE_SQL = """
SELECT dz.Zone AS dropoff_zone, CAST(max(t.tip_amount) AS DOUBLE) AS max_tip
FROM {trips} t, {zones} pz, {zones} dz
WHERE t.PULocationID = pz.LocationID
  AND t.DOLocationID = dz.LocationID
  AND t.PULocationID = {pickup_id}
GROUP BY dz.Zone
ORDER BY max_tip DESC NULLS LAST, dropoff_zone ASC
LIMIT 1
"""


def top_tip_dropoff_zone_sql(spark: SparkSession, green: DataFrame, zones: DataFrame,
                             pickup_id: int = 7, trips_view: str = "green_trip_records",
                             zones_view: str = "zone_lookup") -> DataFrame:
    """:func:`top_tip_dropoff_zone` written as a comma join with its conditions in WHERE.

    Catalyst turns the comma join into two equi-joins (the zone lookup is
    broadcast), never a cross product.
    """
    green.createOrReplaceTempView(trips_view)
    zones.createOrReplaceTempView(zones_view)
    return spark.sql(TOP_TIP_DROPOFF_ZONE_SQL.format(trips=trips_view, zones=zones_view,
                                                     pickup_id=int(pickup_id)))


# ------------------------------------------------------------ FHV questions

def fhv_missing_locations(fhv: DataFrame) -> DataFrame:
    """FHV trip records that lack both the pickup and the dropoff location."""
    return count_rows(fhv.where(F.col("PULocationID").isNull() & F.col("DOLocationID").isNull()))


def fhv_trips_on_day(fhv: DataFrame, day: str = "2021-06-15") -> DataFrame:
    """FHV trip records picked up on ``day``."""
    return count_rows(fhv.where(on_day("pickup_datetime", day)))


def longest_trip_hours(fhv: DataFrame) -> DataFrame:
    """The longest FHV duration in hours among trips with both timestamps (negatives kept)."""
    dropoff = column_named(fhv.columns, "dropoff_datetime")
    both = fhv.where(F.col("pickup_datetime").isNotNull() & F.col(dropoff).isNotNull())
    return both.agg(F.max(duration_hours("pickup_datetime", dropoff)).alias("max_trip_hours"))


def trip_duration_hours(fhv: DataFrame) -> DataFrame:
    """Every FHV trip's signed duration in fractional hours; null when a time is missing."""
    dropoff = column_named(fhv.columns, "dropoff_datetime")
    return fhv.select(
        "dispatching_base_num", "pickup_datetime", F.col(dropoff).alias("dropoff_datetime"),
        duration_hours("pickup_datetime", dropoff).alias("trip_hours"))


def zone_by_id(zones: DataFrame, location_id: int = 148) -> DataFrame:
    """The lookup row of one zone id; no row if it is absent."""
    return zones.where(F.col("LocationID") == F.lit(location_id)).select(
        "LocationID", "Borough", "Zone", "service_zone")


def top_pickup_zone(fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """The busiest pickup zone among trips whose pickup id is in the lookup.

    Trips with a null or unmatched id never compete.  Because a lookup id
    names exactly one zone, counting per id and then joining gives the same
    groups as joining first; counting first lets the partial aggregation
    shrink the trips to a few rows per task before anything is joined.
    """
    counts = (fhv.where(F.col("PULocationID").isNotNull())
              .groupBy("PULocationID").agg(F.count(F.lit(1)).cast("bigint").alias("count")))
    lookup = broadcast_bounded(zones.select(F.col("LocationID").alias("__id"), "Zone"))
    matched = counts.join(lookup, F.col("PULocationID") == F.col("__id"), "inner")
    return top_k(matched.select("PULocationID", "Zone", "count"),
                 [F.col("count").desc(), F.col("PULocationID").asc()], 1)


TOP_PICKUP_ZONE_SQL = """
SELECT z.Zone
FROM (
  SELECT PULocationID, count(1) AS trips
  FROM {trips}
  GROUP BY PULocationID
  ORDER BY trips DESC, PULocationID ASC NULLS LAST
  LIMIT 1
) busiest
JOIN {zones} z ON busiest.PULocationID = z.LocationID
"""


def top_pickup_zone_sql(spark: SparkSession, fhv: DataFrame, zones: DataFrame,
                        trips_view: str = "fhv_trip_records",
                        zones_view: str = "zone_lookup") -> DataFrame:
    """Count per pickup id first, take the busiest id, then name its zone, in SQL.

    A null id is a group of its own and loses ties; when it (or an id the
    lookup lacks) is the busiest, there is no row.
    """
    fhv.createOrReplaceTempView(trips_view)
    zones.createOrReplaceTempView(zones_view)
    return spark.sql(TOP_PICKUP_ZONE_SQL.format(trips=trips_view, zones=zones_view))


# ------------------------------------------------------------ jobs over a data folder

def run_same_day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return same_day_trips(read_table(spark, data_dir, "green_tripdata"))


def run_max_distance_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_distance_by_day(read_table(spark, data_dir, "green_tripdata"))


def run_trips_by_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_by_passenger_count(read_table(spark, data_dir, "green_tripdata"))


def run_top_tip_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tip_dropoff_zone(read_table(spark, data_dir, "green_tripdata"),
                                read_table(spark, data_dir, "taxi_zone_lookup"))


def run_fhv_missing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhv_missing_locations(read_table(spark, data_dir, "fhv_tripdata"))


def run_fhv_trips_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhv_trips_on_day(read_table(spark, data_dir, "fhv_tripdata"))


def run_longest_trip_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_trip_hours(read_table(spark, data_dir, "fhv_tripdata"))


def run_trip_duration_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_duration_hours(read_table(spark, data_dir, "fhv_tripdata"))


def run_zone_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_by_id(read_table(spark, data_dir, "taxi_zone_lookup"))


def run_top_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pickup_zone(read_table(spark, data_dir, "fhv_tripdata"),
                           read_table(spark, data_dir, "taxi_zone_lookup"))


def run_top_pickup_zone_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pickup_zone_sql(spark, read_table(spark, data_dir, "fhv_tripdata"),
                               read_table(spark, data_dir, "taxi_zone_lookup"))
