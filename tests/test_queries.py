"""Questions, rollups and reports against their reference SQL, on clean and odd data."""

import pytest

from fareline.plans import fhv_billing, fhv_tables, marts, quality, questions
from fareline.plans.reference_sql import reference_sql
from tests.support import assert_matches_sql, plan_text

JOBS = {
    "same_day_trips": questions.run_same_day_trips,
    "max_distance_by_day": questions.run_max_distance_by_day,
    "trips_by_passenger_count": questions.run_trips_by_passenger_count,
    "top_tip_dropoff_zone": questions.run_top_tip_dropoff_zone,
    "fhv_missing_locations": questions.run_fhv_missing_locations,
    "fhv_trips_on_day": questions.run_fhv_trips_on_day,
    "longest_trip_hours": questions.run_longest_trip_hours,
    "trip_duration_hours": questions.run_trip_duration_hours,
    "zone_by_id": questions.run_zone_by_id,
    "top_pickup_zone": questions.run_top_pickup_zone,
    "top_pickup_zone_sql": questions.run_top_pickup_zone_sql,
    "fhv_trip_count": fhv_tables.run_fhv_trip_count,
    "fhv_external_table": fhv_tables.run_fhv_external_table,
    "fhv_distinct_bases": fhv_tables.run_fhv_distinct_bases,
    "fhv_partitioned_table": fhv_tables.run_fhv_partitioned_table,
    "fhv_bases_in_range": fhv_tables.run_fhv_bases_in_range,
    "fhv_affiliated_bases_normalized": fhv_tables.run_fhv_affiliated_bases_normalized,
    "daily_trip_counts": marts.run_daily_trip_counts,
    "hourly_pickup_profile": marts.run_hourly_pickup_profile,
    "zone_pair_trip_counts": marts.run_zone_pair_trip_counts,
    "borough_monthly_revenue": marts.run_borough_monthly_revenue,
    "payment_type_mix": marts.run_payment_type_mix,
    "tip_rate_by_zone": marts.run_tip_rate_by_zone,
    "top_zones_per_month": marts.run_top_zones_per_month,
    "avg_trip_duration_by_zone": marts.run_avg_trip_duration_by_zone,
    "fhv_base_monthly_trips": marts.run_fhv_base_monthly_trips,
    "fhv_monthly_zone_trips": marts.run_fhv_monthly_zone_trips,
    "revenue_reconciliation": marts.run_revenue_reconciliation,
    "tripid_service_collisions": marts.run_tripid_service_collisions,
    "service_monthly_summary": marts.run_service_monthly_summary,
    "service_type_distribution": marts.run_service_type_distribution,
    "fare_per_mile_by_rate_code": marts.run_fare_per_mile_by_rate_code,
    "fhv_base_share_by_zone": marts.run_fhv_base_share_by_zone,
    "zone_pair_duration_outliers": marts.run_zone_pair_duration_outliers,
    "peak_concurrent_trips": marts.run_peak_concurrent_trips,
    "zone_revenue_year_over_year": marts.run_zone_revenue_year_over_year,
    "fare_total_gaps": marts.run_fare_total_gaps,
    "fhv_monthly_zone_revenue": fhv_billing.run_fhv_monthly_zone_revenue,
    "fhv_billing_audit": fhv_billing.run_fhv_billing_audit,
    "duplicate_key_report": quality.duplicate_key_report,
    "orphan_location_report": quality.orphan_location_report,
    "duration_anomaly_counts": quality.duration_anomaly_counts,
}


def test_comma_join_form_matches_and_plans_no_cross_product(spark, small_dir):
    from fareline.sources.tables import read_table

    green = read_table(spark, small_dir, "green_tripdata")
    zones = read_table(spark, small_dir, "taxi_zone_lookup")
    df = questions.top_tip_dropoff_zone_sql(spark, green, zones)
    assert_matches_sql(df, small_dir, reference_sql("top_tip_dropoff_zone"), "comma join")
    plan = plan_text(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_pickups_from_distinct_keys_equal_staged_pickups(spark, odd_dir):
    from fareline.plans.build import ModelBuild
    from fareline.sources.tables import read_table
    from tests.support import assert_same_rows

    b = ModelBuild(spark, odd_dir, store_models=False)
    staged = marts.staged_trip_times(b.stg_green(), b.stg_yellow(), b.stg_fhv())
    fast = marts.staged_pickups(read_table(spark, odd_dir, "green_tripdata"),
                                read_table(spark, odd_dir, "yellow_tripdata"),
                                read_table(spark, odd_dir, "fhv_tripdata"))
    assert_same_rows([tuple(r) for r in fast.collect()],
                     [tuple(r) for r in staged.select("service_type", "pickup_datetime").collect()])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_revenue_adds_up_to_the_facts(spark, request, folder):
    rows = marts.run_revenue_reconciliation(spark, request.getfixturevalue(folder)).collect()
    assert rows and all(r.balanced for r in rows)
