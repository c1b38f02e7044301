"""Data-quality checks and the raw-data reports the loaders print.

Each check returns its violations, and passes when there are none.  The suite
grades the fifteen declared checks of the staging and revenue models as pass,
warn or error.  Reports (null counts, duplicate keys, orphan locations,
duration anomalies, table profiles) read the raw trip tables in one pass each.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.columns import code_to_bigint, month_start
from fareline.operators.aggregates import null_counts, table_profile
from fareline.operators.joins import broadcast_bounded
from fareline.schemas import RAW_TRIP_TABLES
from fareline.sources.tables import read_table

log = logging.getLogger(__name__)

# Payment type codes the staging models accept.
ACCEPTED_PAYMENT_TYPES = [1, 2, 3, 4, 5, 6]


# ---------------------------------------------------------------- single checks

def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur more than once, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .where(F.col("count") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows in which ``column`` is null."""
    return df.where(F.col(column).isNull())


def check_relationships(df: DataFrame, column: str, parent: DataFrame,
                        parent_column: str) -> DataFrame:
    """Rows whose non-null ``column`` matches no ``parent_column`` value of ``parent``."""
    keys = broadcast_bounded(parent.select(F.col(parent_column).alias("__parent_key")).distinct())
    return (df.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-null values of ``column`` outside ``values``, with their row counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).count())


# ---------------------------------------------------------------- the suite

@dataclass(frozen=True)
class Check:
    """One declared check of a model column."""

    model: str
    column: str
    name: str          # unique | not_null | relationships | accepted_values
    severity: str      # warn | error


def declared_checks() -> list[Check]:
    """The fifteen checks declared on the staging and revenue models."""
    checks = []
    for model, dropoff_severity, has_payment in (
        ("stg_green_tripdata", "error", True),
        ("stg_yellow_tripdata", "warn", True),
        ("stg_fhv_tripdata", "warn", False),
    ):
        checks += [
            Check(model, "tripid", "unique", "warn"),
            Check(model, "tripid", "not_null", "warn"),
            Check(model, "pickup_locationid", "relationships", "warn"),
            Check(model, "dropoff_locationid", "relationships", dropoff_severity),
        ]
        if has_payment:
            checks.append(Check(model, "payment_type", "accepted_values", "warn"))
    checks.append(Check("dim_monthly_zone_revenue", "revenue_monthly_total_amount",
                        "not_null", "error"))
    return checks


def model_check_results(model_df: DataFrame, checks: Sequence[Check],
                        zone_ids: DataFrame) -> DataFrame:
    """Failure counts of the checks of one model, one row per check.

    Null, relationship and accepted-value checks share one aggregation over
    the model (the zone ids are a size-checked broadcast); each uniqueness
    check is one grouped count.
    """
    ids = broadcast_bounded(zone_ids.select(F.col("locationid").alias("__known")).distinct())
    df = model_df
    row_aggs = {}
    for i, check in enumerate(checks):
        column = F.col(check.column)
        if check.name == "not_null":
            row_aggs[i] = F.count_if(column.isNull())
        elif check.name == "relationships":
            flag = f"__known_{i}"
            df = df.join(ids.withColumnRenamed("__known", flag), column == F.col(flag), "left")
            row_aggs[i] = F.count_if(column.isNotNull() & F.col(flag).isNull())
        elif check.name == "accepted_values":
            row_aggs[i] = F.count_distinct(
                F.when(column.isNotNull() & ~column.isin(ACCEPTED_PAYMENT_TYPES), column))
    parts = []
    if row_aggs:
        counts = df.agg(*[agg.alias(f"f{i}") for i, agg in row_aggs.items()])
        rows = [F.struct(*_identity(checks[i]), F.col(f"f{i}").cast("bigint").alias("failures"))
                for i in row_aggs]
        parts.append(counts.select(F.inline(F.array(*rows))))
    for i, check in enumerate(checks):
        if check.name == "unique":
            dupes = check_unique(model_df, check.column).agg(
                F.count(F.lit(1)).cast("bigint").alias("failures"))
            parts.append(dupes.select(*_identity(check), "failures"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return _grade(result)


def _identity(check: Check):
    return [F.lit(check.model).alias("model"), F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("check_name"), F.lit(check.severity).alias("severity")]


def _grade(results: DataFrame) -> DataFrame:
    failures = F.coalesce(F.col("failures").cast("bigint"), F.lit(0).cast("bigint"))
    return results.select(
        "model", "column_name", "check_name", "severity", failures.alias("failures"),
        F.when(failures == 0, F.lit("pass")).otherwise(F.col("severity")).alias("status"))


def run_checks(models: dict[str, DataFrame], zone_ids: DataFrame,
               checks: Sequence[Check] | None = None) -> DataFrame:
    """Run the declared checks of every model in ``models``; one row per check."""
    checks = list(checks or declared_checks())
    results = None
    for model, df in models.items():
        mine = [c for c in checks if c.model == model]
        if not mine:
            continue
        part = model_check_results(df, mine, zone_ids)
        results = part if results is None else results.unionByName(part)
    return results


def collect_check_results(results: DataFrame) -> list[dict]:
    """Evaluate check results (one small row per check) and log failures."""
    rows = [r.asDict() for r in results.collect()]
    for row in rows:
        if row["status"] != "pass":
            log.warning("check %s(%s.%s) %s: %d failures", row["check_name"], row["model"],
                        row["column_name"], row["status"], row["failures"])
    return rows


def run_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging and revenue models and grade all fifteen checks.

    Each staging model is deduplicated once and checkpointed; its checks and
    the facts behind the revenue model read that copy.  The facts and revenue
    are computed for the checks without being stored (the model build stores
    them); the graded results are stored as ``check_results``.
    """
    from fareline.plans.build import ModelBuild
    from fareline.session import run_folder
    from fareline.sinks.tables import replace_table

    folder = run_folder(spark, "check_suite")
    build = ModelBuild(spark, data_dir, folder, store_models=False)
    models = build.materialized_staging()
    models["dim_monthly_zone_revenue"] = build.monthly_zone_revenue()
    results = run_checks(models, build.zone_seed())
    return replace_table(results, "check_results", f"{folder}/check_results")


# ---------------------------------------------------------------- raw reports

def _raw_tables(spark: SparkSession, data_dir: str):
    for service, table, pickup, dropoff in RAW_TRIP_TABLES:
        yield service, table, pickup, dropoff, read_table(spark, data_dir, table)


def null_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN in floating columns) per column of the three raw trip tables."""
    parts = [null_counts(df, table) for _, table, _, _, df in _raw_tables(spark, data_dir)]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def table_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, SQL types and row count of each raw trip table, one row per column."""
    parts = [table_profile(df, table) for _, table, _, _, df in _raw_tables(spark, data_dir)]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def duplicate_keys(raw: DataFrame, service_type: str, key: Sequence[str],
                   key_value, pickup: str) -> DataFrame:
    """Deduplication keys held by two or more raw rows, with total and distinct row counts.

    Identical rows are counted first, grouped by the whole row, so even a key
    that holds a third of all rows spreads over every task; the second
    aggregation by key then combines one partial row per key and task.
    """
    columns = raw.columns
    per_row = raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = per_row.groupBy(*key).agg(
        F.sum("__copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    return per_key.where(F.col("rows") >= 2).select(
        F.lit(service_type).alias("service_type"), key_value.cast("string").alias("key_value"),
        F.col(pickup).alias("pickup_datetime"), "rows", "distinct_rows")


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip keys the staging models collapse, per service."""
    green = read_table(spark, data_dir, "green_tripdata")
    yellow = read_table(spark, data_dir, "yellow_tripdata")
    fhv = read_table(spark, data_dir, "fhv_tripdata")
    vendor_digits = code_to_bigint("VendorID").cast("string")
    parts = [
        duplicate_keys(green.where(F.col("VendorID").isNotNull()), "Green",
                       ["VendorID", "lpep_pickup_datetime"], vendor_digits, "lpep_pickup_datetime"),
        duplicate_keys(yellow.where(F.col("VendorID").isNotNull()), "Yellow",
                       ["VendorID", "tpep_pickup_datetime"], vendor_digits, "tpep_pickup_datetime"),
        duplicate_keys(fhv, "FHV", ["dispatching_base_num", "pickup_datetime"],
                       F.col("dispatching_base_num"), "pickup_datetime"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orphan_locations(raw: DataFrame, service_type: str, zone_ids: DataFrame) -> DataFrame:
    """Non-null location ids at either trip end that the zone lookup lacks, with row counts.

    Ids are counted first (a partial aggregation down to a few rows per task)
    and only the counts are checked against the lookup.
    """
    ends = raw.select(F.expr(
        "stack(2, 'pickup', CAST(PULocationID AS BIGINT), 'dropoff', CAST(DOLocationID AS BIGINT))"
        " AS (trip_end, locationid)"))
    counts = (ends.where(F.col("locationid").isNotNull())
              .groupBy("trip_end", "locationid").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
    known = broadcast_bounded(zone_ids.select(F.col("LocationID").cast("bigint").alias("locationid")))
    return (counts.join(known, "locationid", "left_anti")
            .select(F.lit(service_type).alias("service_type"), "trip_end", "locationid", "rows"))


def orphan_location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan location ids per service and trip end, over all raw trips."""
    zones = read_table(spark, data_dir, "taxi_zone_lookup")
    parts = [orphan_locations(df, service, zones)
             for service, _, _, _, df in _raw_tables(spark, data_dir)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duration_anomalies(raw: DataFrame, service_type: str, pickup: str, dropoff: str) -> DataFrame:
    """Per pickup month: trips, and those with negative, zero, over-a-day or missing durations."""
    pu, do = F.col(pickup), F.col(dropoff)
    return (raw.groupBy(month_start(pu).alias("pickup_month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("trips"),
                 F.count_if(do < pu).cast("bigint").alias("negative_trips"),
                 F.count_if(do == pu).cast("bigint").alias("zero_trips"),
                 F.count_if(do > pu + F.expr("INTERVAL 24 HOURS")).cast("bigint").alias("over_day_trips"),
                 F.count_if(do.isNull()).cast("bigint").alias("missing_dropoff"))
            .select(F.lit(service_type).alias("service_type"), "pickup_month", "trips",
                    "negative_trips", "zero_trips", "over_day_trips", "missing_dropoff"))


def duration_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration anomalies per service and pickup month over all raw trips."""
    parts = [duration_anomalies(df, service, pickup, dropoff)
             for service, _, pickup, dropoff, df in _raw_tables(spark, data_dir)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])

