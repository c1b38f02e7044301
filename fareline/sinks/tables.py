"""Writing models and lake data.

Tables are stored as Parquet under an explicit location and registered in the
catalog, so a replace never depends on leftovers of an earlier session and a
drop never deletes data that other readers hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, name: str, location: str,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as the catalog table ``name`` at ``location``, replacing it; return the table."""
    writer = df.write.mode("overwrite").format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def stored_copy(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` to the fresh folder ``location`` and read it back.

    Parquet takes a fraction of the disk that a checkpoint of the same rows takes.
    """
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a view evaluated on every read; return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def overwrite_partitions(df: DataFrame, location: str, partition_by: Sequence[str],
                         compression: str | None = None) -> None:
    """Replace only the partitions present in ``df``; others stay untouched.

    Rows are rebalanced on the partition columns first, so each partition
    gets a few well-sized files rather than one per task.
    """
    writer = (df.hint("rebalance", *partition_by).write.mode("overwrite").format("parquet")
              .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by))
    if compression:
        writer = writer.option("compression", compression)
    writer.save(location)


def repartition_write(df: DataFrame, location: str, files: int = 12) -> str:
    """Spread rows evenly over ``files`` Parquet files; fails if ``location`` exists."""
    df.repartition(files).write.mode("errorifexists").parquet(location)
    return location


def replace_partitioned_clustered_table(df: DataFrame, name: str, location: str,
                                        partition_column: str,
                                        cluster_columns: Sequence[str]) -> DataFrame:
    """Replace a catalog table partitioned by one column and sorted by others within it.

    The table is declared from the frame's schema (nothing is listed) and
    filled with one ``INSERT OVERWRITE``, which registers each written
    partition in the catalog; a later filter on the partition column lists
    only the matching folders.  Rows are range-partitioned on the partition
    column and then the cluster columns, so a busy day is split over several
    writer tasks that each cover a disjoint, sorted range, and Parquet min/max
    statistics skip row groups.
    """
    spark = df.sparkSession
    data_columns = [f for f in df.schema.fields if f.name != partition_column]
    part = df.schema[partition_column]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*data_columns, part])
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet "
              f"PARTITIONED BY (`{partition_column}`) LOCATION '{location}'")
    order = [partition_column, *cluster_columns]
    (df.select(*[f.name for f in data_columns], partition_column)
       .repartitionByRange(*order)
       .sortWithinPartitions(*order)
       .write.insertInto(name, overwrite=True))
    return spark.table(name)


def jdbc_replace(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 batch_size: int = 10_000, max_connections: int = 16) -> None:
    """Replace a database table with ``df``; the table's DDL is derived from the frame.

    Rows are inserted in batches of ``batch_size`` over at most
    ``max_connections`` concurrent connections, so a wide cluster cannot
    overwhelm the database.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    props.setdefault("numPartitions", str(max_connections))
    df.write.jdbc(url, table, mode="overwrite", properties=props)


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              time_column: str | None = None, edges: Sequence[str] = (),
              max_connections: int = 16) -> DataFrame:
    """Read a database table back, timestamps without a time zone.

    With ``time_column`` (named as the database's SQL quotes it) and ``edges``
    (``YYYY-MM-DD`` days), the table is read in parallel: one range between each
    two edges, one before the first, one from the last on, and one for nulls, so
    each row is read once.  At most ``max_connections`` ranges are read at a time.
    """
    props = dict(properties or {})
    props.setdefault("preferTimestampNTZ", "true")
    if not edges:
        return spark.read.jdbc(url, table, properties=props)
    times = [f"{{ts '{day} 00:00:00'}}" for day in sorted(set(edges))]
    ranges = [f"{time_column} IS NULL", f"{time_column} < {times[0]}"]
    ranges += [f"{time_column} >= {start} AND {time_column} < {end}"
               for start, end in zip(times[:-1], times[1:])]
    ranges.append(f"{time_column} >= {times[-1]}")
    return (spark.read.jdbc(url, table, predicates=ranges, properties=props)
            .coalesce(max_connections))
