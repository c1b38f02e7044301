"""Parsing monthly CSV files held as a table of lines.

A raw file arrives as rows ``(file_name, line_no, line)``.  Line 1 is the
header; fields are the text split at every comma.  Each data line is paired
with its file's header by a join on ``file_name`` (the header side is one row
per file and is broadcast after a size check), and fields are bound by header
name or by position.  Parsing is strict and never fails a job: empty text is
null, and text that does not match its type's pattern is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.operators.joins import broadcast_bounded

# Text patterns of the field types.  A number is an optional minus sign,
# digits, and an optional point with digits; timestamps are YYYY-MM-DD HH:MM:SS.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+(\.0+)?\z"
DECLARED_INT_PATTERN = r"^-?[0-9]+(\.0)?\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
FILE_NAME_PATTERN = r"^([A-Za-z]+)_tripdata_([0-9]{4})-([0-9]{2})"

# Field kinds: how a text field becomes a typed value.
#   double     a number, else null
#   bigint     a whole number (7 or 7.0), else null
#   int        a declared 32-bit int (7 or 7.0), else null
#   timestamp  YYYY-MM-DD HH:MM:SS as timestamp_ntz, else null
#   text       the text exactly as written
GREEN_TYPED = [
    ("VendorID", "double"), ("lpep_pickup_datetime", "timestamp"),
    ("lpep_dropoff_datetime", "timestamp"), ("store_and_fwd_flag", "text"),
    ("RatecodeID", "double"), ("PULocationID", "bigint"), ("DOLocationID", "bigint"),
    ("passenger_count", "double"), ("trip_distance", "double"), ("fare_amount", "double"),
    ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"),
    ("tolls_amount", "double"), ("ehail_fee", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("payment_type", "double"), ("trip_type", "double"),
    ("congestion_surcharge", "double"),
]
YELLOW_TYPED = [
    ("VendorID", "double"), ("tpep_pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "timestamp"), ("passenger_count", "double"),
    ("trip_distance", "double"), ("RatecodeID", "double"), ("store_and_fwd_flag", "text"),
    ("PULocationID", "bigint"), ("DOLocationID", "bigint"), ("payment_type", "double"),
    ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
    ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("congestion_surcharge", "double"),
]
# The declared FHV schema, bound by position whatever the header says.
FHV_DECLARED = [
    ("dispatching_base_num", "text"), ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"), ("PULocationID", "int"), ("DOLocationID", "int"),
    ("SR_Flag", "text"), ("Affiliated_base_number", "text"),
]


def _uncleaned(typed: Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    """Columns as converted without cleaning: times and texts stay text, the rest is double."""
    return [(name, "text" if kind in ("timestamp", "text") else "double") for name, kind in typed]


UNCLEANED = {"yellow": _uncleaned(YELLOW_TYPED), "green": _uncleaned(GREEN_TYPED),
             "fhv": _uncleaned(FHV_DECLARED)}


def uncleaned_columns(service: str) -> list[tuple[str, str]]:
    """Column names and kinds of a service's files converted without cleaning."""
    if service not in UNCLEANED:
        raise ValueError(f"unknown service {service!r}; known are {', '.join(UNCLEANED)}")
    return UNCLEANED[service]


# Spark SQL type of each field kind.
KIND_TYPES = {"double": "double", "bigint": "bigint", "int": "int",
              "timestamp": "timestamp_ntz", "text": "string"}


def spec_schema(spec: Sequence[tuple[str, str]], extra: str = "") -> str:
    """DDL schema of the typed columns of ``spec`` (plus ``extra`` DDL columns)."""
    ddl = ", ".join(f"`{name}` {KIND_TYPES[kind]}" for name, kind in spec)
    return f"{ddl}, {extra}" if extra else ddl


def split_fields(line: Column) -> Column:
    """Split a line at every comma, keeping empty trailing fields."""
    return F.split(line, ",", -1)


def parse_field(text: Column, kind: str) -> Column:
    """Turn one text field into a typed value; empty or malformed text is null."""
    value = F.nullif(text, F.lit(""))
    if kind == "text":
        return value
    if kind == "double":
        return F.when(value.rlike(NUMBER_PATTERN), value.try_cast("double"))
    if kind in ("bigint", "int"):
        pattern = WHOLE_NUMBER_PATTERN if kind == "bigint" else DECLARED_INT_PATTERN
        digits = F.regexp_extract(value, r"^(-?[0-9]+)", 1)
        return F.when(value.rlike(pattern), digits.try_cast(kind))
    if kind == "timestamp":
        return F.when(value.rlike(TIMESTAMP_PATTERN), value.try_cast("timestamp_ntz"))
    raise ValueError(f"unknown field kind: {kind}")


def file_parts(file_name: Column) -> dict[str, Column]:
    """Service, year and month named by a file called ``{service}_tripdata_{YYYY}-{MM}-...``."""
    return {
        "service": F.nullif(F.regexp_extract(file_name, FILE_NAME_PATTERN, 1), F.lit("")),
        "year": F.nullif(F.regexp_extract(file_name, FILE_NAME_PATTERN, 2), F.lit("")).cast("int"),
        "month": F.nullif(F.regexp_extract(file_name, FILE_NAME_PATTERN, 3), F.lit("")).cast("int"),
    }


# Most files whose headers are broadcast to every task; with more files the
# header join is shuffled (and AQE splits a file that holds most lines).
HEADER_BROADCAST_FILES = 200_000


def lines_with_header(lines: DataFrame) -> DataFrame:
    """Data lines (line_no > 1) with ``fields`` and their file's ``header`` fields.

    Columns: file_name, line_no, line, fields, header, header_names (lower case),
    n_fields, n_header.
    The header side holds one row per file; after its row count is checked
    it is broadcast, so the lines themselves are never shuffled.
    """
    headers = broadcast_bounded(
        lines.where(F.col("line_no") == 1)
             .select("file_name", split_fields(F.col("line")).alias("header"),
                     split_fields(F.lower("line")).alias("header_names")),
        HEADER_BROADCAST_FILES)
    data = (lines.where(F.col("line_no") > 1)
            .select("file_name", "line_no", "line", split_fields(F.col("line")).alias("fields")))
    return (data.join(headers, "file_name", "inner")
            .withColumn("n_fields", F.size("fields"))
            .withColumn("n_header", F.size("header")))


def loadable(df: DataFrame) -> Column:
    """A data line loads when it is not empty and has no more fields than its header."""
    return (F.col("line") != F.lit("")) & (F.col("n_fields") <= F.col("n_header"))


def bind_by_header(df: DataFrame, spec: Sequence[tuple[str, str]],
                   keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns bound by header name, ignoring case; a missing column or short line gives null."""
    cols = [F.col(c) for c in keep]
    for name, kind in spec:
        pos = F.array_position(F.col("header_names"), F.lit(name.lower()))
        text = F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))
        cols.append(parse_field(text, kind).alias(name))
    return df.select(*cols)


def bind_by_position(df: DataFrame, spec: Sequence[tuple[str, str]],
                     keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns bound by position; surplus fields are ignored, missing ones null."""
    cols = [F.col(c) for c in keep]
    for i, (name, kind) in enumerate(spec):
        cols.append(parse_field(F.get(F.col("fields"), i), kind).alias(name))
    return df.select(*cols)


def service_files(lines: DataFrame, service: str) -> DataFrame:
    """Lines of the files of one service (``green_``, ``yellow_`` or ``fhv_`` names)."""
    return lines.where(F.col("file_name").startswith(f"{service}_"))


# Up to this many file names are pushed to the scan as a list.
PUSHED_FILE_NAMES = 10_000


def lines_of_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of the files that ``files`` names in ``file_name``.

    A list of names lets the scan skip all other files; more than ``PUSHED_FILE_NAMES`` are
    joined instead.
    """
    names = [row.file_name for row in files.select("file_name").limit(PUSHED_FILE_NAMES + 1).collect()]
    if len(names) > PUSHED_FILE_NAMES:
        return lines.join(files, "file_name", "left_semi")
    return lines.where(F.col("file_name").isin(names))


def parse_service_lines(lines: DataFrame, service: str, spec: Sequence[tuple[str, str]],
                        keep: Sequence[str] = ()) -> DataFrame:
    """Loadable data lines of one service's files, bound by header name and typed."""
    data = lines_with_header(service_files(lines, service))
    return bind_by_header(data.where(loadable(data)), spec, keep)
