"""Bringing an append-only warehouse table back in line with the lake.

Appends keep every copy, so a month that was loaded twice counts double, and one that was
never loaded is missing.  The lake holds each month once and is the measure here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.operators.joins import broadcast_bounded
from fareline.plans.ingest import append_to_warehouse


def _days(rows: DataFrame, day: Column, side: str) -> DataFrame:
    """Row count and checksum of each day."""
    checksum = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    return rows.groupBy(day.alias("day")).agg(F.struct(F.count("*"), checksum).alias(side))


def differing_copies(lake: DataFrame, warehouse: DataFrame, time: str) -> DataFrame:
    """Distinct rows that lake and warehouse hold in different numbers.

    Adds ``lake_copies`` and ``warehouse_copies`` to the lake's columns.  Nulls are equal, and
    so are 0.0 and -0.0.  Rows are first counted per day of the column ``time``; only the rows of days
    that differ are compared one by one.
    """
    warehouse = warehouse.select(*lake.columns)
    day = F.coalesce(F.to_date(time).cast("string"), F.lit("none"))
    days = (_days(lake, day, "lake").join(_days(warehouse, day, "warehouse"), "day", "full")
            .where(~F.col("lake").eqNullSafe(F.col("warehouse"))).select("day").checkpoint())
    sides = [rows.withColumns({"day": day, "__lake": F.lit(number)}).join(broadcast_bounded(days), "day", "left_semi")
             for rows, number in ((lake, 1), (warehouse, 0))]
    return (sides[0].unionByName(sides[1]).groupBy(*lake.columns)
            .agg(F.sum("__lake").alias("lake_copies"), F.sum(1 - F.col("__lake")).alias("warehouse_copies"))
            .where("lake_copies <> warehouse_copies"))


def repair_warehouse(lake: DataFrame, table: str, folder: str, time: str) -> DataFrame:
    """Make warehouse ``table`` hold every row as often as ``lake`` does; return what differed.

    Missing rows are appended.  If there are surplus copies, the lake's rows are written to a new
    folder below ``folder`` and the catalog then points the table there, so readers see the
    table before or after the repair.  Replaced files stay where they are.  A repair that stops
    halfway is completed by the next one; without differences nothing is written.
    """
    spark = lake.sparkSession
    found = differing_copies(lake, spark.table(table), time).checkpoint()
    if not found.where("warehouse_copies > lake_copies").isEmpty():
        location = f"{folder}/{table}-{uuid.uuid4().hex[:12]}"
        lake.select(*spark.table(table).columns).write.parquet(location)
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    elif not found.isEmpty():
        copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("lake_copies") - F.col("warehouse_copies")))
        missing = found.withColumn("__copy", copies).select(*spark.table(table).columns)
        append_to_warehouse(missing, table, folder)
    return found
