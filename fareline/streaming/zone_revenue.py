"""Yellow monthly zone revenue kept current while raw yellow trips stream in.

Staging keeps one row per vendor and pickup time, the first by its other columns, so a late
row can displace a trip that was counted before.  Two tables remember what was counted, and
both only grow:

- the store holds each trip that was its key's first row when it came;
- the partial sums hold what each batch added to, and took back from, the revenue between
  two zones in a month.

A batch reads the stored rows of its own keys and rewrites none.  The revenue of a month is
the sum of its partial sums; only months that a batch touches are refreshed.  Rows carry
their batch's number, so a batch that is run again after a stop sees the same earlier rows,
and what it writes twice counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.columns import month_text, trunc_month
from fareline.operators.dedup import first_per_key
from fareline.operators.joins import join_two_roles
from fareline.plans.core import dim_zones, known_zones
from fareline.plans.staging import TAXI_KEY_COLUMNS, TAXI_ORDER, typed_taxi_trips
from fareline.schemas import REVENUE_COLUMNS, REVENUE_SUMS, YELLOW
from fareline.session import run_folder
from fareline.sinks.partitioned import (
    create_partitioned_table, overwrite_table_partitions, rebalanced,
)
from fareline.sources.tables import read_table, zone_seed
from fareline.streaming.sources import table_stream

MONTH = ["month_key"]
NO_MONTH = "none"  # the month key of trips without a pickup time
PAIR = ["revenue_month", "pickup_locationid", "dropoff_locationid"]
SUMMED = [column for _, column in REVENUE_SUMS] + ["passenger_count", "trip_distance"]


def _keyed(raw: DataFrame) -> DataFrame:
    month = F.coalesce(month_text("pickup_datetime"), F.lit(NO_MONTH))
    return typed_taxi_trips(raw, YELLOW).withColumn("month_key", month)


def staged_trips(store: DataFrame) -> DataFrame:
    """The trips that count now: of each key's stored rows, the first."""
    return first_per_key(store, TAXI_KEY_COLUMNS, TAXI_ORDER)


def changed_trips(incoming: DataFrame, store: DataFrame) -> DataFrame:
    """Trips that begin to count with a batch (``sign`` 1) and those they displace (-1)."""
    names = [f"__batch{i}" for i in range(len(TAXI_KEY_COLUMNS))]
    keys = incoming.select(*TAXI_KEY_COLUMNS).distinct().toDF(*names)
    same = [F.col(key).eqNullSafe(F.col(name)) for key, name in zip(TAXI_KEY_COLUMNS, names)]
    before = staged_trips(store.join(keys, same, "left_semi")).withColumn("sign", F.lit(-1))
    after = staged_trips(incoming).withColumn("sign", F.lit(1))
    # Each key has at most one row of either kind.  A stored row that is equal stays first.
    order = (Window.partitionBy(*TAXI_KEY_COLUMNS)
             .orderBy(*[F.col(c).asc_nulls_last() for c in TAXI_ORDER], "sign"))
    return (before.unionByName(after).withColumn("__place", F.row_number().over(order))
            .where("(sign = 1 and __place = 1) or (sign = -1 and __place = 2)").drop("__place"))


def partial_sums(changes: DataFrame) -> DataFrame:
    """What changed trips add to the revenue of each month and pair of zones."""
    def signed(column: str) -> Column:
        return F.sum(F.when(F.col("sign") < 0, -F.col(column)).otherwise(F.col(column)))

    def values(column: str) -> Column:
        return F.sum(F.when(F.col(column).isNotNull(), F.col("sign")).otherwise(0))

    return (changes.withColumn("revenue_month", trunc_month("pickup_datetime"))
            .groupBy("month_key", *PAIR)
            .agg(F.sum("sign").alias("trips"), *[signed(c).alias(c) for c in SUMMED],
                 *[values(c).alias(f"{c}_values") for c in SUMMED]))


def revenue_of_sums(sums: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly zone revenue from partial sums, as the batch model gives it for the trips."""
    def total(column: str) -> Column:
        return F.when(F.sum(f"{column}_values") > 0, F.sum(column))

    def mean(column: str) -> Column:
        return total(column).cast("double") / F.nullif(F.sum(f"{column}_values"), F.lit(0))

    once = sums.dropDuplicates(["batch", *PAIR])
    return (join_two_roles(once, known_zones(zones))
            .groupBy("month_key", F.col("pickup_zone").alias("revenue_zone"), "revenue_month")
            .agg(*[total(column).alias(name) for name, column in REVENUE_SUMS],
                 F.sum("trips").alias("total_monthly_trips"),
                 mean("passenger_count").alias("avg_monthly_passenger_count"),
                 mean("trip_distance").alias("avg_monthly_trip_distance"))
            .where("total_monthly_trips > 0").withColumn("service_type", F.lit("Yellow"))
            .select(*REVENUE_COLUMNS, "month_key"))


def _append(rows: DataFrame, table: str) -> None:
    columns = rows.sparkSession.table(table).columns
    rebalanced(rows.select(*columns), MONTH).write.insertInto(table)


def process_batch(batch: DataFrame, number: int, zones: DataFrame, store: str, sums: str,
                  revenue: str) -> None:
    """Count one batch of raw yellow trips and refresh the revenue of its months."""
    spark = batch.sparkSession
    incoming = _keyed(batch).checkpoint()
    months = [row.month_key for row in incoming.select("month_key").distinct().collect()]
    if not months:
        return
    touched = F.col("month_key").isin(months)
    earlier = spark.table(store).where(touched & (F.col("batch") < number)).drop("batch")
    changes = changed_trips(incoming, earlier).withColumn("batch", F.lit(number).cast("long")).checkpoint()
    _append(changes.where("sign = 1"), store)
    _append(partial_sums(changes).withColumn("batch", F.lit(number).cast("long")), sums)
    refreshed = revenue_of_sums(spark.table(sums).where(touched), zones).checkpoint()
    overwrite_table_partitions(refreshed, revenue, MONTH)
    kept = {row.month_key for row in refreshed.select("month_key").distinct().collect()}
    for month in sorted(set(months) - kept):
        spark.sql(f"ALTER TABLE {revenue} DROP IF EXISTS PARTITION (month_key = '{month}')")


def _open_table(empty: DataFrame, table: str, location: str) -> None:
    """Declare a table over its folder, with the partitions that earlier sessions left there."""
    empty.write.mode("append").partitionBy(*MONTH).parquet(location)
    create_partitioned_table(empty, table, location, MONTH)
    empty.sparkSession.catalog.recoverPartitions(table)


def run_zone_revenue_stream(spark: SparkSession, trips: DataFrame, zones: DataFrame,
                            folder: str, store: str = "yellow_staged_store",
                            revenue: str = "yellow_zone_revenue_live") -> DataFrame:
    """Run the stream over everything available now; return the maintained revenue table.

    The tables and the stream's progress live in ``folder`` and belong together.
    """
    sums = f"{revenue}_sums"
    keyed = _keyed(spark.createDataFrame([], trips.schema)).withColumn("batch", F.lit(0).cast("long"))
    changes = keyed.withColumn("sign", F.lit(1))
    no_sums = partial_sums(changes).withColumn("batch", F.lit(0).cast("long"))
    for table, empty in ((store, keyed), (sums, no_sums), (revenue, revenue_of_sums(no_sums, zones))):
        _open_table(empty, table, f"{folder}/{table}")

    def process(batch: DataFrame, number: int) -> None:
        process_batch(batch, number, zones, store, sums, revenue)

    query = (trips.writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{folder}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.table(revenue).select(*REVENUE_COLUMNS)


def run_streaming_yellow_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored yellow trips into live monthly zone revenue."""
    folder = run_folder(spark, "streaming_yellow_zone_revenue")
    for table in ("yellow_staged_store", "yellow_zone_revenue_live", "yellow_zone_revenue_live_sums"):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    zones = dim_zones(zone_seed(read_table(spark, data_dir, "taxi_zone_lookup"))).cache()
    return run_zone_revenue_stream(spark, table_stream(spark, data_dir, "yellow_tripdata"),
                                   zones, folder)
