"""Merging the small files of a partitioned table while others read it.

The rows of a partition are written anew as few files in a folder of their own; then the
catalog points the partition there.  That switch is one catalog change, so a reader sees
the old files or the new ones, never both.  A run that stops halfway leaves partitions
that are merged and others that are not, and the next run goes on.  Replaced files stay
where they are, for readers that began before the switch.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TARGET_BYTES = 128 << 20


def partition_files(table: DataFrame, partitions: Sequence[str]) -> dict[tuple, tuple[int, int]]:
    """Number of data files and their bytes, per partition that has rows."""
    files = table.select(*partitions, "_metadata.file_path", "_metadata.file_size").distinct()
    rows = files.groupBy(*partitions).agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes")).collect()
    return {tuple(row[name] for name in partitions): (row["files"], row["bytes"]) for row in rows}


def merge_small_files(spark: SparkSession, name: str, location: str, partitions: Sequence[str],
                      target_bytes: int = TARGET_BYTES) -> dict[tuple, tuple[int, int]]:
    """Merge the files of each partition of table ``name`` into one per started ``target_bytes``.

    ``location`` is a folder for merged files; partition columns are whole numbers or text without
    quotes.  Partitions with no more files than that are left alone, so a second run does
    nothing.  Returns the number of files per partition before and after.
    """
    table = spark.table(name)
    before = partition_files(table, partitions)
    wanted = {key: math.ceil(size / target_bytes) for key, (files, size) in before.items()
              if files > math.ceil(size / target_bytes)}
    if not wanted:
        return {key: (files, files) for key, (files, _) in before.items()}
    plan = spark.createDataFrame([(*key, count) for key, count in wanted.items()],
                                 [*partitions, "slots"])
    chosen = reduce(or_, [reduce(lambda a, b: a & b, [F.col(c) == v for c, v in zip(partitions, key)])
                          for key in wanted])
    folder = f"{location}/merged-{uuid.uuid4().hex[:12]}"
    # A row's place depends on its content alone, so a repeated task writes the same rows.
    slot = F.pmod(F.xxhash64(*table.columns), F.col("slots"))
    (table.where(chosen).join(F.broadcast(plan), list(partitions))
     .repartition(sum(wanted.values()), *partitions, slot).select(*table.columns)
     .write.partitionBy(*partitions).parquet(folder))

    merged = spark.read.schema(table.schema).parquet(folder)
    rows = [dict(frame.groupBy(F.concat_ws("/", *partitions)).count().collect())
            for frame in (table.where(chosen), merged)]
    if rows[0] != rows[1]:
        raise RuntimeError(f"rows of {name} changed while its files were merged; nothing was switched")
    for key in sorted(wanted):
        values = [(column, f"'{value}'" if isinstance(value, str) else value) for column, value in zip(partitions, key)]
        spec = ", ".join(f"{column} = {value}" for column, value in values)
        path = "/".join(f"{column}={value}" for column, value in zip(partitions, key))
        spark.sql(f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION '{folder}/{path}'")
    spark.catalog.refreshTable(name)
    after = partition_files(spark.table(name), partitions)
    return {key: (files, after[key][0]) for key, (files, _) in before.items()}


def lake_compaction(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Merge the files of a trip lake and report per month.

    Returns ``year``, ``month``, ``files_before``, ``files_after``, and the merged lake's ``trips``
    and ``total_amount``.
    """
    files = merge_small_files(spark, name, location, ["year", "month"])
    counts = spark.createDataFrame([(*key, *numbers) for key, numbers in files.items()],
                                   "year int, month int, files_before long, files_after long")
    amount = F.sum(F.col("total_amount").cast("decimal(38,9)")).cast("decimal(38,9)")
    totals = spark.table(name).groupBy("year", "month").agg(F.count("*").alias("trips"), amount.alias("total_amount"))
    return counts.join(totals, ["year", "month"])
