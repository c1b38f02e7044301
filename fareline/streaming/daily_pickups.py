"""Continuous FHV pickup counts per day and pickup zone.

A stateful streaming aggregation keeps one count per (day, zone) in the state
store, with no watermark, so no record is ever dropped as late; the state is
bounded by calendar days times zones, not by trip volume.  Each micro-batch
emits only the keys it changed (update mode), and those rows are upserted
into a table partitioned by pickup month.  Replaying a batch after a restart
emits the same counts, so the upsert leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.columns import month_text
from fareline.sinks.partitioned import (
    create_partitioned_table, session_setting, upsert_partitions,
)

KEYS = ["pickup_date", "PULocationID"]
PARTITIONS = ["pickup_month"]
COLUMNS = ["pickup_date", "PULocationID", "trips"]

# State-store partitions of the count.  The state holds one row per day and
# zone, bounded by the calendar, so a fixed, modest number suits any volume;
# it is recorded in the checkpoint when the query first starts.
STATE_PARTITIONS = 16


def daily_pickup_counts(trips: DataFrame) -> DataFrame:
    """Pickups per calendar day and pickup id (a null id is its own group)."""
    return (trips.groupBy(F.to_date("pickup_datetime").alias("pickup_date"),
                          F.col("PULocationID"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("trips")))


def _with_partition(df: DataFrame) -> DataFrame:
    return df.withColumn("pickup_month", month_text("pickup_date"))


def run_daily_pickups_stream(spark: SparkSession, trips: DataFrame, table: str, location: str,
                             checkpoint: str, state_partitions: int = STATE_PARTITIONS) -> DataFrame:
    """Run the stream over everything available now and return the maintained table.

    Stopping and restarting resumes from ``checkpoint``; running again with
    nothing new changes nothing.
    """
    counts = daily_pickup_counts(trips)
    create_partitioned_table(_with_partition(counts), table, location, PARTITIONS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(spark, table, _with_partition(batch), KEYS, PARTITIONS)

    # The stream copies the session's settings when it starts.
    with session_setting(spark, "spark.sql.shuffle.partitions", str(state_partitions)):
        query = (counts.writeStream.outputMode("update").foreachBatch(upsert)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.table(table).select(*COLUMNS)


def run_streaming_fhv_daily_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored FHV trips into daily pickup counts per zone."""
    from fareline.session import run_folder
    from fareline.streaming.sources import table_stream

    folder = run_folder(spark, "streaming_fhv_daily_pickups")
    spark.sql("DROP TABLE IF EXISTS fhv_daily_pickups")
    return run_daily_pickups_stream(spark, table_stream(spark, data_dir, "fhv_tripdata"),
                                    "fhv_daily_pickups", f"{folder}/fhv_daily_pickups",
                                    f"{folder}/_checkpoint")
