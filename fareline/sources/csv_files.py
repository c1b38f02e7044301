"""Reading monthly CSV files directly from storage.

These readers wrap Spark's CSV source for the ways the trip files are read:
with inferred types, as all strings, against a declared schema, skipping
lines with surplus fields, sampling a schema, and counting lines.  A gzip
file is read by a single task (gzip cannot be split), so many monthly files
read in one call are what spreads the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fareline.sources.csv_lines import (
    FILE_NAME_PATTERN, NUMBER_PATTERN, TIMESTAMP_PATTERN, parse_field,
)

SURPLUS_COLUMN = "_surplus_field"


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def csv_scan_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """CSV with a header, column types inferred from the data (one extra pass)."""
    return spark.read.csv(_paths(paths), header=True, inferSchema=True)


def csv_scan_strings(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """CSV with a header, every column a string."""
    return spark.read.csv(_paths(paths), header=True)


def csv_scan_schema(spark: SparkSession, paths: str | Sequence[str],
                    schema: StructType | str) -> DataFrame:
    """CSV read against a declared schema, bound by position; the header line is skipped."""
    return spark.read.schema(schema).csv(_paths(paths), header=True, enforceSchema=True)


def csv_scan_skip_bad(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """CSV with a header, every column a string, skipping lines with surplus fields.

    Lines are read permissively with one extra column past the header; a line
    that fills it had too many fields and is dropped.  Short lines are padded
    with nulls.  Text such as ``NA`` stays text.
    """
    header = spark.read.csv(_paths(paths), header=True).columns
    schema = StructType([StructField(c, StringType()) for c in header]
                        + [StructField(SURPLUS_COLUMN, StringType())])
    rows = spark.read.schema(schema).csv(_paths(paths), header=True, mode="PERMISSIVE",
                                         enforceSchema=True)
    return rows.where(F.col(SURPLUS_COLUMN).isNull()).drop(SURPLUS_COLUMN)


def csv_sample_types(spark: SparkSession, path: str, rows: int = 1000) -> DataFrame:
    """Inferred type of each column of one file from its header and first ``rows`` lines.

    One aggregation over the sample checks every column at once: ``bigint``
    if all non-empty values are integers, else ``double`` if all are numbers,
    else ``timestamp`` if all are timestamps, else ``string``; ``null`` if
    the column is empty throughout the sample.
    """
    sample = spark.read.csv(path, header=True).limit(rows)
    checks = []
    for name in sample.columns:
        value = F.col(f"`{name}`")
        present = value.isNotNull() & (value != F.lit(""))
        checks += [
            F.count_if(present).alias(f"{name}__n"),
            F.count_if(present & value.rlike(r"^-?[0-9]+\z")).alias(f"{name}__int"),
            F.count_if(present & value.rlike(NUMBER_PATTERN)).alias(f"{name}__num"),
            F.count_if(present & value.rlike(TIMESTAMP_PATTERN)).alias(f"{name}__ts"),
        ]
    counts = sample.agg(*checks)
    entries = []
    for i, name in enumerate(sample.columns):
        n = F.col(f"`{name}__n`")
        kind = (F.when(n == 0, F.lit("null"))
                .when(F.col(f"`{name}__int`") == n, F.lit("bigint"))
                .when(F.col(f"`{name}__num`") == n, F.lit("double"))
                .when(F.col(f"`{name}__ts`") == n, F.lit("timestamp"))
                .otherwise(F.lit("string")))
        entries.append(F.struct(F.lit(i + 1).alias("column_position"),
                                F.lit(name).alias("column_name"), kind.alias("inferred_type")))
    return counts.select(F.inline(F.array(*entries)))


def text_line_count(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines per file, header included, as a line counter on each file reports."""
    return (spark.read.text(_paths(paths))
            .groupBy(F.input_file_name().alias("file"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines")))


def period_paths(base: str, service: str, years: Sequence[int], months: Sequence[int],
                 suffix: str = ".csv.gz") -> list[str]:
    """Paths of a service's monthly files: ``{base}/{service}_tripdata_{YYYY}-{MM}{suffix}``."""
    return [f"{base.rstrip('/')}/{service}_tripdata_{year}-{month:02d}{suffix}"
            for year in years for month in months]


def period_scan(spark: SparkSession, base: str, service: str, years: Sequence[int],
                months: Sequence[int], suffix: str = ".csv.gz",
                spec: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """All the given months of a service in one plan; ``source_file`` holds each row's file.

    Spark's CSV reader binds every file of one read to the first file's
    header, so each month's file is read on its own (its header names its
    columns) and the reads are unioned by name into a single job.  With
    ``spec`` every file is typed by header name (see :func:`typed_by_name`);
    without it columns stay text.
    """
    parts = []
    for path in period_paths(base, service, years, months, suffix):
        rows = spark.read.csv(path, header=True).withColumn("source_file", F.input_file_name())
        parts.append(typed_by_name(rows, spec) if spec else rows)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part, allowMissingColumns=True)
    return result


def typed_by_name(rows: DataFrame, spec: Sequence[tuple[str, str]]) -> DataFrame:
    """Cast text columns by header name with the strict parsers of the line-table loads.

    Months whose files disagree on a column's type (``1`` against ``1.0``)
    still load as one table of the declared type; a missing column is null.
    """
    present = {c.lower(): c for c in rows.columns}
    cols = []
    for name, kind in spec:
        source = present.get(name.lower())
        text = F.col(f"`{source}`") if source else F.lit(None).cast("string")
        cols.append(parse_field(text, kind).alias(name))
    return rows.select(*cols, *[c for c in ("source_file",) if c in rows.columns])


def file_period(path: F.Column) -> tuple[F.Column, F.Column]:
    """Year and month named by a file path ending in ``{service}_tripdata_{YYYY}-{MM}...``."""
    name = F.regexp_extract(path, r"([^/]+)$", 1)
    return (F.regexp_extract(name, FILE_NAME_PATTERN, 2).cast("int"),
            F.regexp_extract(name, FILE_NAME_PATTERN, 3).cast("int"))
