"""Aggregations used by the loaders' reports and the data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from fareline.functions.columns import is_null_or_nan


def count_rows(df: DataFrame, name: str = "trips") -> DataFrame:
    """One row with the frame's row count."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: how many values are null (or NaN for floats), and the row count.

    All columns are counted in a single pass; the wide result row is turned
    into one row per column with ``stack``, which runs on the single result row.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__total")]
    for i, field in enumerate(fields):
        floating = isinstance(field.dataType, (DoubleType, FloatType))
        aggs.append(F.count_if(is_null_or_nan(F.col(f"`{field.name}`"), floating)).alias(f"__n{i}"))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{f.name}', __n{i}" for i, f in enumerate(fields))
    return wide.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(fields)}, {pairs}) as (column_name, null_rows)"),
        F.col("__total").alias("total_rows"),
    ).select("table_name", "column_name", F.col("null_rows").cast("bigint"),
             F.col("total_rows").cast("bigint"))


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, name, SQL type name and the table's row count.

    The schema is metadata, so only the row count runs as a job; the column
    list is expanded from literals on that single result row.
    """
    entries = [
        F.struct(F.lit(i + 1).alias("column_position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(df.schema.fields)
    ]
    total = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    return total.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*entries)),
                        "row_count")
