"""From delivered monthly files to stored trips, and from there to monthly revenue.

``TripStore`` keeps the trips of delivered files, one table per service, and a ledger of
the files it has taken in.  Each load writes partitions of its own, which count only once
the ledger names them.  A run that stops halfway leaves nothing visible, and the next one
writes the same load again.  One load runs at a time.

``check_deliveries`` compares deliveries with their content, so that files that cannot be
trusted are set aside while the others load.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.plans.core import dim_zones, fact_trips, monthly_zone_revenue
from fareline.plans.ingest import is_csv_source
from fareline.plans.staging import stage_green, stage_yellow
from fareline.schemas import FHV_RAW_COLUMNS, GREEN_RAW_COLUMNS, YELLOW_RAW_COLUMNS
from fareline.session import run_folder, work_root
from fareline.sinks.partitioned import create_partitioned_table, overwrite_table_partitions
from fareline.sinks.tables import replace_table
from fareline.sources.csv_lines import (
    FHV_DECLARED, GREEN_TYPED, YELLOW_TYPED, bind_by_header, lines_of_files, lines_with_header,
    loadable, spec_schema,
)
from fareline.sources.tables import read_table, zone_seed

# Typed columns of each service's trips, bound by header name.
STORED_COLUMNS = {"green": GREEN_TYPED, "yellow": YELLOW_TYPED, "fhv": FHV_DECLARED}
# Columns that a service's files must have, compared without case.
REQUIRED_COLUMNS = {"green": GREEN_RAW_COLUMNS, "yellow": YELLOW_RAW_COLUMNS, "fhv": FHV_RAW_COLUMNS}
LOAD = ["load_id"]


class TripStore:
    """Trips of delivered files below ``folder``, in catalog tables that begin with ``name``."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark, self.name = spark, name
        work_root(spark)
        self.ledger = f"{name}_files"
        schemas = {self.ledger: "file_name string, service string, loaded_rows long, load_id int"}
        for service, columns in STORED_COLUMNS.items():
            schemas[self.table(service)] = spec_schema(columns, "file_name string, load_id int")
        for table, schema in schemas.items():
            empty = spark.createDataFrame([], schema)
            # The folder must exist for loads of earlier sessions to be looked up in it.
            empty.write.mode("append").partitionBy(*LOAD).parquet(f"{folder}/{table}")
            create_partitioned_table(empty, table, f"{folder}/{table}", LOAD)
            spark.catalog.recoverPartitions(table)

    def table(self, service: str) -> str:
        return f"{self.name}_{service}_trips"

    def files(self) -> DataFrame:
        """Files taken in: ``file_name``, ``service``, ``loaded_rows`` and ``load_id``."""
        return self.spark.table(self.ledger)

    def last_load(self) -> int:
        return self.files().agg(F.max("load_id")).first()[0] or 0

    def trips(self, service: str) -> DataFrame:
        """All trips of a service taken in so far, with the columns of its files."""
        return (self.spark.table(self.table(service)).where(F.col("load_id") <= self.last_load())
                .select(*[name for name, _ in STORED_COLUMNS[service]]))

    def take_in(self, lines: DataFrame, files: DataFrame) -> None:
        """Load those of ``files`` (``file_name``, ``service``) that are new and have lines.

        A file's first line names its columns.  Empty lines and lines with surplus fields are
        left out.  Files without lines are tried again by later calls.
        """
        new = (files.select("file_name", "service").distinct()
               .join(self.files(), "file_name", "left_anti")
               .join(lines.select("file_name").distinct(), "file_name", "left_semi").checkpoint())
        if new.isEmpty():
            return
        load = self.last_load() + 1
        counts = self.spark.createDataFrame([], "file_name string, loaded_rows long")
        for service in sorted(row.service for row in new.select("service").distinct().collect()):
            columns = STORED_COLUMNS[service]
            data = lines_with_header(lines_of_files(lines, new.where(F.col("service") == service)))
            rows = bind_by_header(data.where(loadable(data)), columns, keep=["file_name"])
            written = self._write(rows, self.table(service), load)
            counts = counts.unionByName(written.groupBy("file_name").agg(F.count("*").alias("loaded_rows")))
        self._write(new.join(counts, "file_name", "left").fillna({"loaded_rows": 0}), self.ledger, load)

    def _write(self, rows: DataFrame, table: str, load: int) -> DataFrame:
        """Write the rows of a load in place of what a run that stopped may have left of it."""
        self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (load_id = {load})")
        overwrite_table_partitions(rows.withColumn("load_id", F.lit(load)), table, LOAD)
        return self.spark.table(table).where(F.col("load_id") == load)


# ------------------------------------------------------------ deliveries to revenue

def deliveries_to_revenue(arrivals: DataFrame, lines: DataFrame, zones: DataFrame, folder: str,
                          name: str = "delivered") -> DataFrame:
    """Take in new green and yellow files and bring the stored monthly revenue up to date.

    A file is taken in once, however often it is delivered.  Facts and revenue are replaced
    as whole tables, and only if files or zones have changed since they were built.  A run
    that stops anywhere is completed by the next one.
    """
    spark = arrivals.sparkSession
    store = TripStore(spark, folder, name)
    service = F.regexp_extract("file_name", "^(green|yellow)_", 1)
    store.take_in(lines, arrivals.select("file_name", service.alias("service")).where("service <> ''"))

    zones = dim_zones(zone_seed(zones))
    checksum = zones.agg(F.sum(F.xxhash64(*zones.columns).cast("decimal(38,0)")).cast("string")).first()[0]
    state, revenue = (store.last_load(), checksum), f"{name}_monthly_zone_revenue"
    built = f"{name}_built_from"
    if not (spark.catalog.tableExists(built) and spark.table(built).first() == state):
        facts = replace_table(fact_trips(stage_green(store.trips("green")), stage_yellow(store.trips("yellow")),
                                         zones), f"{name}_fact_trips", f"{folder}/{name}_fact_trips")
        replace_table(monthly_zone_revenue(facts), revenue, f"{folder}/{revenue}")
        replace_table(spark.createDataFrame([state], "load_id int, zones string"), built, f"{folder}/{built}")
    return spark.table(revenue)


# ------------------------------------------------------------ checking deliveries

def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Header, size and checksum of each file; its lines arrive in order, over any number of batches."""
    name, header, size, digest = None, None, 0, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "file_name": pa.array([name], pa.string()), "header": pa.array([header], pa.string()),
            "text_bytes": pa.array([size], pa.int64()), "text_md5": [digest.hexdigest()]})

    for batch in batches:
        names = batch.column("file_name").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1), len(names)]
        for first, last in pairwise(cuts):
            if first == last:
                continue
            if digest is None or names[first] != name:
                if digest is not None:
                    yield finished()
                name, size, digest = names[first], 0, hashlib.md5(usedforsecurity=False)
                header = batch.column("line")[first].as_py() if batch.column("line_no")[first].as_py() == 1 else None
            text = "".join(f"{line}\n" for line in batch.column("line")[first:last].to_pylist()).encode()
            size += len(text)
            digest.update(text)
    if digest is not None:
        yield finished()


def describe_files(lines: DataFrame) -> DataFrame:
    """``header``, ``text_bytes`` and ``text_md5`` of each file's text.

    A file's text is its lines in order, each with a line feed.  A checksum needs the lines one
    after another, so one task reads a file; it holds one batch of lines at a time.
    """
    return (lines.select("file_name", "line_no", "line").repartition("file_name")
            .sortWithinPartitions("file_name", "line_no")
            .mapInArrow(_describe, "file_name string, header string, text_bytes long, text_md5 string"))


def check_deliveries(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``status`` and ``reason`` to each delivery.

    ``rejected`` deliveries have the first reason that applies: ``suffix`` (no CSV file),
    ``service`` (unknown), ``missing`` (no lines), ``size`` or ``checksum`` (not those of the
    text) or ``columns`` (the header lacks some).  Of a file's other deliveries the earliest is
    ``loaded``, the rest are ``repeated``.
    """
    found = arrivals.join(describe_files(lines), "file_name", "left")
    header = F.split(F.lower("header"), ",")
    lacking = F.lit(False)
    for service, columns in REQUIRED_COLUMNS.items():
        needed = F.array(*[F.lit(column.lower()) for column in columns])
        lacking |= (F.col("service") == service) & (F.size(F.array_except(needed, header)) > 0)
    reason = (F.when(~is_csv_source("file_name"), "suffix")
              .when(~F.coalesce(F.col("service").isin(*REQUIRED_COLUMNS), F.lit(False)), "service")
              .when(F.col("text_bytes").isNull(), "missing")
              .when(~F.col("byte_size").eqNullSafe(F.col("text_bytes")), "size")
              .when(~F.lower("md5").eqNullSafe(F.col("text_md5")), "checksum")
              .when(F.col("header").isNull() | lacking, "columns"))
    order = Window.partitionBy("file_name", F.col("reason").isNull()).orderBy("arrived_at", "arrival_id")
    status = (F.when(F.col("reason").isNotNull(), "rejected")
              .when(F.row_number().over(order) == 1, "loaded").otherwise("repeated"))
    return (found.withColumn("reason", reason).withColumn("status", status)
            .select(*arrivals.columns, "status", "reason"))


def delivery_intake(arrivals: DataFrame, lines: DataFrame, folder: str, name: str = "intake") -> DataFrame:
    """Check all deliveries, store the rejected ones with their reason, and load the others.

    Returns per delivery ``arrival_id``, ``file_name``, ``status``, ``reason`` and
    ``loaded_rows``, the rows that the delivery brought.  A rerun loads only new files.
    """
    store = TripStore(arrivals.sparkSession, folder, name)
    checked = check_deliveries(arrivals, lines).checkpoint()
    replace_table(checked.where("status = 'rejected'"), f"{name}_rejected", f"{folder}/{name}_rejected")
    accepted = checked.where("status = 'loaded'")
    store.take_in(lines, accepted)
    rows = F.when(F.col("status") == "loaded", F.col("loaded_rows"))
    return (checked.join(store.files().select("file_name", "loaded_rows"), "file_name", "left")
            .select("arrival_id", "file_name", "status", "reason",
                    F.coalesce(rows, F.lit(0)).cast("long").alias("loaded_rows")))


# ------------------------------------------------------------ jobs over a data folder

def _fresh(spark: SparkSession, name: str) -> str:
    """A folder for a run that starts from nothing; catalog entries of earlier runs are dropped."""
    for table in spark.sql(f"SHOW TABLES LIKE '{name}_*'").where("not isTemporary").collect():
        spark.sql(f"DROP TABLE IF EXISTS {table.tableName}")
    return run_folder(spark, name)


def run_deliveries_to_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly zone revenue from all delivered green and yellow files."""
    return deliveries_to_revenue(
        read_table(spark, data_dir, "file_arrivals"), read_table(spark, data_dir, "trip_csv_lines"),
        read_table(spark, data_dir, "taxi_zone_lookup"), _fresh(spark, "delivered"), "delivered")


def run_delivery_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every delivery in the log."""
    return delivery_intake(read_table(spark, data_dir, "file_arrivals"),
                           read_table(spark, data_dir, "trip_csv_lines"), _fresh(spark, "intake"), "intake")
