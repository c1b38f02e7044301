"""Physical plans and storage layouts: broadcasts, pushdown, pruning, no Python in models."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fareline.plans import fhv_tables, questions, staging
from fareline.plans.build import ModelBuild
from fareline.schemas import GREEN
from fareline.sources.tables import read_table
from fareline.streaming import zone_revenue
from tests.support import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_facts_join_zones_by_broadcast_without_python(spark, small_dir):
    build = ModelBuild(spark, small_dir, store_models=False)
    for df in (build.fact_trips(), build.fact_fhv_trips(), build.monthly_zone_revenue()):
        plan = plan_text(df)
        assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in plan
        assert not any(node in plan for node in PYTHON_NODES)


def test_staging_dedup_limits_groups_before_the_shuffle(spark, small_dir):
    plan = plan_text(ModelBuild(spark, small_dir).stg_yellow())
    # A limit before the shuffle would sort whole splits of the input in memory.
    assert "Partial" not in plan and plan.index("WindowGroupLimit") < plan.index("Exchange")


def test_day_filters_reach_the_scan(spark, small_dir):
    plan = plan_text(questions.same_day_trips(read_table(spark, small_dir, "green_tripdata")))
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), IsNotNull(lpep_dropoff_datetime), " \
           "GreaterThanOrEqual(lpep_pickup_datetime" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_text(questions.fhv_missing_locations(read_table(spark, small_dir, "fhv_tripdata")))
    assert "ReadSchema: struct<PULocationID:int,DOLocationID:int>" in plan


def test_date_range_reads_only_its_partitions(spark, small_dir):
    table = fhv_tables.run_fhv_partitioned_table(spark, small_dir)
    plan = plan_text(fhv_tables.bases_in_range(table))
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    files = [f for f in table.where(F.col("pickup_date").between("2019-03-01", "2019-03-31"))
             .inputFiles()]
    assert files and all("pickup_date=2019-03" in f for f in files)


def test_partitions_are_sorted_by_affiliated_base(spark, small_dir):
    table = fhv_tables.run_fhv_partitioned_table(spark, small_dir)
    for path in table.inputFiles()[:50]:
        values = pq.read_table(path.removeprefix("file:"), columns=["Affiliated_base_number"]) \
            .column(0).to_pylist()
        present = [v for v in values if v is not None]
        assert present == sorted(present)
        if None in values:
            assert values[:values.count(None)] == [None] * values.count(None)


def test_revenue_aggregates_partially_before_its_shuffle(spark, small_dir):
    plan = plan_text(ModelBuild(spark, small_dir, store_models=False).monthly_zone_revenue())
    tree = plan.split("\n\n")[0]
    assert tree.count("HashAggregate") == 2
    aggregate_exchanges = [line for line in plan.splitlines() if "hashpartitioning(pickup_zone" in line]
    assert len(aggregate_exchanges) == 1


def test_trip_key_and_label_are_made_after_deduplication(spark, small_dir):
    typed = staging.typed_taxi_trips(read_table(spark, small_dir, "green_tripdata"), GREEN)
    assert not {"tripid", "payment_type_description"} & set(typed.columns)
    plan = staging.run_stg_green_tripdata(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "md5" in plan and "md5" not in plan[plan.index("Exchange"):]


def test_staging_sorts_only_after_its_one_shuffle(spark, small_dir):
    for run in (staging.run_stg_green_tripdata, staging.run_stg_yellow_tripdata, staging.run_stg_fhv_tripdata):
        plan = run(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1
        assert "Sort [" in plan and "Sort [" not in plan[plan.index("Exchange"):]


def test_facts_sort_trips_only_after_the_shuffle(spark, small_dir):
    plan = ModelBuild(spark, small_dir, store_models=False).fact_trips()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == plan.count("Exchange hashpartitioning") == 2
    # A limit before the shuffle sorts whole splits of the input.
    assert "row_number(), 1, Final" in plan and "row_number(), 1, Partial" not in plan


def test_streamed_trips_come_together_before_they_are_sorted(spark, small_dir):
    batch = zone_revenue._keyed(read_table(spark, small_dir, "yellow_tripdata"))
    plan = batch._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(tpep_pickup_datetime" in plan and "Sort [" not in plan


def test_bases_of_a_month_store_only_that_month(spark, small_dir):
    fhv_tables.run_fhv_bases_in_range(spark, small_dir)
    files = spark.table("fhv_tripdata_in_range").inputFiles()
    assert files and all("pickup_date=2019-03" in f for f in files)
