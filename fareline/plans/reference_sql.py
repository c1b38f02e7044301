"""Loading reference SQL files that state what a query returns.

Each ``.sql`` file next to a plan module is one query written in plain SQL over
the raw tables (``green_tripdata``, ``taxi_zone_lookup``, ...) or over other
reference queries.  :func:`reference_sql` inlines the queries it depends on as
common table expressions so the result runs on its own in any SQL engine that
has the raw tables as views.
"""

from __future__ import annotations

from importlib import resources

# Reference queries that read other reference queries, and which ones.
REFERENCE_DEPENDENCIES = {
    "fact_trips": ["stg_green_tripdata", "stg_yellow_tripdata", "dim_zones"],
    "fact_fhv_trips": ["stg_fhv_tripdata", "dim_zones"],
    "dim_monthly_zone_revenue": ["fact_trips"],
    "staged_trip_times": ["stg_green_tripdata", "stg_yellow_tripdata", "stg_fhv_tripdata"],
    "daily_trip_counts": ["staged_trip_times"],
    "hourly_pickup_profile": ["staged_trip_times"],
    "zone_pair_trip_counts": ["fact_trips"],
    "borough_monthly_revenue": ["fact_trips"],
    "payment_type_mix": ["fact_trips"],
    "tip_rate_by_zone": ["fact_trips"],
    "top_zones_per_month": ["fact_trips"],
    "avg_trip_duration_by_zone": ["fact_trips"],
    "fhv_base_monthly_trips": ["stg_fhv_tripdata"],
    "fhv_monthly_zone_trips": ["fact_fhv_trips"],
    "revenue_reconciliation": ["fact_trips", "dim_monthly_zone_revenue"],
    "tripid_service_collisions": ["stg_green_tripdata", "stg_yellow_tripdata"],
    "csv_to_database": ["csv_line_fields"],
    "csv_to_parquet": ["csv_line_fields"],
    "lake_backfill": ["csv_line_fields"],
    "warehouse_load_clean": ["csv_line_fields"],
    "warehouse_backfill": ["csv_line_fields"],
    "malformed_line_quarantine": ["csv_line_fields"],
    "csv_sample_schema": ["csv_line_fields"],
    "schema_drift_report": ["csv_sample_schema"],
    "late_record_report": ["csv_line_fields"],
    "streaming_yellow_zone_revenue": ["dim_monthly_zone_revenue"],
    "fact_trips_merge": ["fact_trips"],
    "revenue_month_upsert": ["dim_monthly_zone_revenue"],
    "trip_models_build": ["dim_monthly_zone_revenue"],
    "monthly_catchup": ["csv_to_parquet"],
    "service_monthly_summary": ["fact_trips"],
    "service_type_distribution": ["fact_trips"],
    "fare_per_mile_by_rate_code": ["fact_trips"],
    "fhv_base_share_by_zone": ["fact_fhv_trips"],
    "zone_pair_duration_outliers": ["fact_trips"],
    "peak_concurrent_trips": ["staged_trip_times"],
    "zone_revenue_year_over_year": ["dim_monthly_zone_revenue"],
    "fare_total_gaps": ["fact_trips"],
    "fhv_monthly_zone_revenue": ["fact_fhv_trips"],
    "fhv_billing_audit": ["stg_fhv_tripdata"],
    "check_suite": ["stg_green_tripdata", "stg_yellow_tripdata", "stg_fhv_tripdata",
                    "dim_monthly_zone_revenue"],
}


def sql_text(name: str) -> str:
    """The text of ``<name>.sql`` from this package, without a trailing semicolon."""
    text = resources.files("fareline.plans").joinpath("sql", f"{name}.sql").read_text()
    return text.strip().rstrip(";")


def _closure(name: str, seen: list[str]) -> list[str]:
    for dep in REFERENCE_DEPENDENCIES.get(name, []):
        if dep not in seen:
            _closure(dep, seen)
            seen.append(dep)
    return seen


def reference_sql(name: str, dependencies: list[str] | None = None) -> str:
    """Self-contained reference SQL for ``name``, dependencies inlined as CTEs."""
    deps = list(dependencies) if dependencies is not None else _closure(name, [])
    if not deps:
        return sql_text(name)
    ctes = ",\n".join(f"{dep} AS (\n{sql_text(dep)}\n)" for dep in deps)
    body = "\n".join(line for line in sql_text(name).splitlines()
                     if not line.lstrip().startswith("--"))
    head = body.lstrip()
    if head[:4].upper() == "WITH" and head[4:5].isspace():
        return f"WITH {ctes},\n{head[5:]}"
    return f"WITH {ctes}\n{body}"
