"""Audits of the raw monthly files: line counts, malformed lines, inferred schemas,
schema drift between months, late records and the delivery log.

All of them work on the table of lines, one row per line, and group by file
with partial aggregation; no file is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.session import run_folder
from fareline.sinks.tables import replace_table
from fareline.sources.csv_lines import (
    NUMBER_PATTERN, TIMESTAMP_PATTERN, file_parts, lines_with_header, loadable, parse_field,
    split_fields,
)
from fareline.sources.tables import read_table

# Data lines per file that a schema sample reads.
SAMPLE_LINES = 1000

INTEGER_PATTERN = r"^-?[0-9]+\z"


def text_line_count(lines: DataFrame) -> DataFrame:
    """Lines per file, header and empty lines included (what a line counter reports)."""
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot load: empty, or with a field count other than the header's."""
    data = lines_with_header(lines)
    reason = (F.when(F.col("line") == F.lit(""), F.lit("empty"))
              .when(F.col("n_fields") > F.col("n_header"), F.lit("surplus_fields"))
              .when(F.col("n_fields") < F.col("n_header"), F.lit("missing_fields")))
    return (data.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", F.col("n_fields").cast("int").alias("fields"),
                    F.col("n_header").cast("int").alias("expected"), "line"))


def quarantine_malformed_lines(lines: DataFrame, table: str, location: str) -> DataFrame:
    """Store malformed lines in their own table; loads go on with :func:`loadable` lines."""
    return replace_table(malformed_lines(lines), table, location)


def file_delivery_audit(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivered file: deliveries, first and last arrival, days late, and whether it landed."""
    deliveries = arrivals.groupBy("file_name").agg(
        F.min("service").alias("service"), F.min("period").alias("period"),
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"))
    content = lines.groupBy("file_name").agg(
        F.count_if(F.col("line_no") != 1).cast("bigint").alias("__data_lines"))
    due = F.add_months(F.col("period"), 1).cast("timestamp_ntz")
    seconds_late = (F.col("first_arrived_at") - due).cast("decimal(24,6)")
    return (deliveries.join(content, "file_name", "left")
            .select("file_name", "service", "period", "deliveries", "first_arrived_at",
                    "last_arrived_at",
                    F.floor(seconds_late / F.lit(86400)).cast("int").alias("days_late"),
                    F.col("__data_lines").isNotNull().alias("landed"),
                    F.coalesce(F.col("__data_lines"), F.lit(0).cast("bigint")).alias("data_lines")))


def csv_sample_schema(lines: DataFrame, sample_lines: int = SAMPLE_LINES) -> DataFrame:
    """Inferred type of each header column of every file, from its first data lines.

    The sample is lines 2..``sample_lines + 1`` of each file, ignoring lines
    whose field count differs from the header's.  Over a column's non-empty
    sample values the type is ``bigint`` if all are integers, else ``double``
    if all are numbers, else ``timestamp`` if all have the form
    ``YYYY-MM-DD HH:MM:SS``, else
    ``string``; ``null`` when there are none.
    """
    data = lines_with_header(lines).where(F.col("line_no") <= sample_lines + 1)
    values = (data.where((F.col("line") != F.lit("")) & (F.col("n_fields") == F.col("n_header")))
              .select("file_name", F.posexplode("fields").alias("pos", "value"))
              .where(F.col("value") != F.lit("")))
    value = F.col("value")
    stats = values.groupBy("file_name", "pos").agg(
        F.bool_and(value.rlike(INTEGER_PATTERN)).alias("all_int"),
        F.bool_and(value.rlike(NUMBER_PATTERN)).alias("all_number"),
        F.bool_and(value.rlike(TIMESTAMP_PATTERN)).alias("all_timestamp"))
    headers = (lines.where(F.col("line_no") == 1)
               .select("file_name", F.posexplode(split_fields(F.col("line"))).alias("pos", "column_name")))
    inferred = (F.when(F.col("all_int").isNull(), F.lit("null"))
                .when(F.col("all_int"), F.lit("bigint"))
                .when(F.col("all_number"), F.lit("double"))
                .when(F.col("all_timestamp"), F.lit("timestamp"))
                .otherwise(F.lit("string")))
    return (headers.join(stats, ["file_name", "pos"], "left")
            .select("file_name", (F.col("pos") + 1).cast("int").alias("column_position"),
                    "column_name", inferred.alias("inferred_type")))


def schema_drift_report(sample_schema: DataFrame) -> DataFrame:
    """Header positions whose column name or inferred type differs between a service's files."""
    service = F.regexp_extract(F.col("file_name"), r"^(.*?)_tripdata_", 1)
    known_type = F.when(F.col("inferred_type") != F.lit("null"), F.col("inferred_type"))
    grouped = sample_schema.groupBy(service.alias("service"), "column_position").agg(
        F.sort_array(F.collect_set("column_name")).alias("names"),
        F.sort_array(F.collect_set(known_type)).alias("types"),
        F.count(F.lit(1)).cast("bigint").alias("files"))
    return grouped.where((F.size("names") > 1) | (F.size("types") > 1))


def late_record_report(lines: DataFrame) -> DataFrame:
    """Per file: loadable lines, and those whose pickup lies before or after the file's month."""
    data = lines_with_header(lines)
    rows = data.where(loadable(data))
    month = F.make_date(file_parts(F.col("file_name"))["year"],
                        file_parts(F.col("file_name"))["month"], F.lit(1))
    pickup = parse_field(F.get(F.col("fields"), 1), "timestamp")
    start = F.col("file_month").cast("timestamp_ntz")
    end = F.add_months(F.col("file_month"), 1).cast("timestamp_ntz")
    return (rows.select("file_name", month.alias("file_month"), pickup.alias("pickup"))
            .groupBy("file_name", "file_month")
            .agg(F.count(F.lit(1)).cast("bigint").alias("data_rows"),
                 F.count_if(F.col("pickup") < start).cast("bigint").alias("early_rows"),
                 F.count_if(F.col("pickup") >= end).cast("bigint").alias("future_rows"),
                 F.count_if(F.col("pickup").isNull()).cast("bigint").alias("bad_pickup_rows")))


# ------------------------------------------------------------ jobs over a data folder

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_csv_lines")


def run_text_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_line_count(_lines(spark, data_dir))


def run_malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "malformed_line_quarantine")
    return quarantine_malformed_lines(_lines(spark, data_dir), "quarantined_csv_lines",
                                      f"{folder}/quarantined_csv_lines")


def run_file_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_delivery_audit(read_table(spark, data_dir, "file_arrivals"),
                               _lines(spark, data_dir))


def run_csv_sample_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_sample_schema(_lines(spark, data_dir))


def run_schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema_drift_report(csv_sample_schema(_lines(spark, data_dir)))


def run_late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_record_report(_lines(spark, data_dir))
