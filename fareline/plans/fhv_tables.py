"""Catalog tables over stored FHV data, and the questions asked of them.

The external table registers the stored files without copying them.  The
partitioned table adds the pickup date, stores one partition per date and
range-sorts each partition by affiliated base, so date filters prune
partitions and base filters skip row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.aggregates import count_rows
from fareline.session import run_folder, table_path
from fareline.sinks.tables import replace_partitioned_clustered_table
from fareline.sources.tables import register_external_table

EXTERNAL_TABLE = "fhv_tripdata_external"
PARTITIONED_TABLE = "fhv_tripdata_partitioned"


def register_fhv_external(spark: SparkSession, location: str,
                          name: str = EXTERNAL_TABLE) -> DataFrame:
    """Register the FHV files at ``location`` as the unmanaged table ``name``."""
    return register_external_table(spark, name, location)


def with_pickup_date(fhv: DataFrame) -> DataFrame:
    """FHV rows plus ``pickup_date``, the calendar date of the pickup (wall clock)."""
    return fhv.withColumn("pickup_date", F.to_date("pickup_datetime"))


def replace_fhv_partitioned(spark: SparkSession, fhv: DataFrame, location: str,
                            name: str = PARTITIONED_TABLE) -> DataFrame:
    """Replace the date-partitioned FHV table at ``location`` and register it as ``name``."""
    return replace_partitioned_clustered_table(
        with_pickup_date(fhv), name, location, "pickup_date",
        ["Affiliated_base_number", "pickup_datetime"])


def distinct_affiliated_bases(fhv: DataFrame) -> DataFrame:
    """Distinct affiliated base numbers, compared exactly; null is one value."""
    return fhv.select(F.col("Affiliated_base_number").alias("affiliated_base_number")).distinct()


def bases_in_range(partitioned: DataFrame, lo: str = "2019-03-01",
                   hi: str = "2019-03-31") -> DataFrame:
    """Distinct affiliated bases with pickups in [lo, hi], read only from those partitions."""
    in_range = F.col("pickup_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    return distinct_affiliated_bases(partitioned.where(in_range))


def normalized_affiliated_bases(fhv: DataFrame) -> DataFrame:
    """Affiliated bases after trimming white space and upper-casing, with spellings and trips.

    Rows are first counted per raw spelling (a partial aggregation that
    shrinks a hot base to one row per task), then per clean form.
    """
    raw = F.col("Affiliated_base_number")
    clean = F.upper(F.regexp_replace(raw, r"^\s+|\s+$", ""))
    spellings = (fhv.where(raw.isNotNull())
                 .groupBy(clean.alias("affiliated_base_number"), raw.alias("__raw"))
                 .agg(F.count(F.lit(1)).alias("__trips")))
    return (spellings.where(F.col("affiliated_base_number") != F.lit(""))
            .groupBy("affiliated_base_number")
            .agg(F.count(F.lit(1)).cast("bigint").alias("spellings"),
                 F.sum("__trips").cast("bigint").alias("trips")))


def run_fhv_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored FHV trips as a catalog table and read them through it."""
    return register_fhv_external(spark, table_path(data_dir, "fhv_tripdata"))


def run_fhv_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the FHV table registered over its files."""
    return count_rows(run_fhv_external_table(spark, data_dir))


def run_fhv_distinct_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct affiliated bases of all FHV trips, read through the registered table."""
    return distinct_affiliated_bases(run_fhv_external_table(spark, data_dir))


def run_fhv_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store FHV trips partitioned by pickup date and sorted by affiliated base; read them back."""
    fhv = spark.read.parquet(table_path(data_dir, "fhv_tripdata"))
    table = replace_fhv_partitioned(spark, fhv, run_folder(spark, "fhv_partitioned_table"))
    return table.select(*fhv.columns, "pickup_date")


def run_fhv_bases_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct affiliated bases with March 2019 pickups, from a partitioned table of that month."""
    lo, hi = "2019-03-01", "2019-03-31"
    pickup = F.col("pickup_datetime")
    fhv = (spark.read.parquet(table_path(data_dir, "fhv_tripdata"))
           .where((pickup >= F.lit(lo).cast("timestamp_ntz"))
                  & (pickup < F.date_add(F.lit(hi).cast("date"), 1).cast("timestamp_ntz"))))
    table = replace_fhv_partitioned(spark, fhv, run_folder(spark, "fhv_bases_in_range"),
                                    "fhv_tripdata_in_range")
    return bases_in_range(table, lo, hi)


def run_fhv_affiliated_bases_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean affiliated base numbers with their raw spellings and trips."""
    return normalized_affiliated_bases(spark.read.parquet(table_path(data_dir, "fhv_tripdata")))
