"""Intermediate tables written to the shared work folder and read again.

Loops that join a table with itself use this in place of a checkpoint: a table
read from Parquet also carries its true size, so Spark plans each step afresh.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from fareline.session import run_folder


class StepStore:
    """Writes the steps of one loop below a fresh folder."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.steps = spark, run_folder(spark, job), count()

    def keep(self, table: DataFrame) -> DataFrame:
        path = f"{self.folder}/{next(self.steps):03d}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)
