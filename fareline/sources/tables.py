"""Reading stored tables: Parquet files, catalog tables and the zone seed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the stored table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def register_external_table(spark: SparkSession, name: str, location: str,
                            partitioned: bool = False) -> DataFrame:
    """Register Parquet files as an unmanaged catalog table without copying them.

    Registering again under the same name replaces the definition only; the
    files are never touched.  A partitioned location has its partitions
    recovered so that reads see them.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def zone_seed(zones: DataFrame) -> DataFrame:
    """The zone lookup with the location id forced to a whole number; text kept as is."""
    return zones.select(
        F.col("LocationID").cast("bigint").alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
    )


def in_periods(year: F.Column, month: F.Column, years: Iterable[int],
               months: Iterable[int]) -> F.Column:
    """Predicate for the product of ``years`` and ``months`` (partition pruning on a lake)."""
    return year.isin(list(years)) & month.isin(list(months))
