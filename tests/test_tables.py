"""Catalog behaviour of stored tables: replaced, not grown; registered, not copied."""

import os
import shutil
import tempfile

from fareline.plans import fhv_tables
from fareline.plans.build import ModelBuild
from fareline.sources.tables import read_table, register_external_table


def test_registering_twice_replaces_the_definition_and_copies_nothing(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="ext-")
    copy = os.path.join(folder, "fhv.parquet")
    shutil.copy(os.path.join(small_dir, "fhv_tripdata.parquet"), copy)
    before = sorted(os.listdir(folder))
    first = register_external_table(spark, "ext_probe", copy).count()
    second = register_external_table(spark, "ext_probe", copy).count()
    assert first == second == read_table(spark, small_dir, "fhv_tripdata").count()
    assert sorted(os.listdir(folder)) == before


def test_partitioned_table_rerun_replaces_rows(spark, small_dir):
    fhv = read_table(spark, small_dir, "fhv_tripdata")
    location = tempfile.mkdtemp(prefix="part-") + "/t"
    fhv_tables.replace_fhv_partitioned(spark, fhv, location, "part_probe")
    again = fhv_tables.replace_fhv_partitioned(spark, fhv, location, "part_probe")
    assert again.count() == fhv.count()


def test_seed_load_twice_gives_the_same_rows(spark, small_dir):
    build = ModelBuild(spark, small_dir, tempfile.mkdtemp(prefix="seed-"))
    first = sorted(tuple(r) for r in build.zone_seed().collect())
    again = ModelBuild(spark, small_dir, build.folder).zone_seed()
    assert sorted(tuple(r) for r in again.collect()) == first
    assert len(first) == 265


def test_staging_is_a_view_evaluated_on_read(spark, small_dir):
    build = ModelBuild(spark, small_dir, tempfile.mkdtemp(prefix="view-"))
    build.stg_green()
    table = [t for t in spark.catalog.listTables() if t.name == "stg_green_tripdata"]
    assert table and table[0].isTemporary and table[0].tableType == "TEMPORARY"


def test_distinct_bases_agree_between_registered_table_and_stored_copy(spark, small_dir):
    registered = fhv_tables.run_fhv_distinct_bases(spark, small_dir)
    copy = tempfile.mkdtemp(prefix="copy-") + "/fhv"
    read_table(spark, small_dir, "fhv_tripdata").write.parquet(copy)
    stored = fhv_tables.distinct_affiliated_bases(spark.read.parquet(copy))
    assert sorted(registered.collect(), key=str) == sorted(stored.collect(), key=str)
