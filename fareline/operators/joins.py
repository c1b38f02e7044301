"""Joins against dimensions.

A side is broadcast only after its row count is checked against a bound; a
larger side falls back to a shuffled join, which AQE may still turn into a
broadcast or split for skew at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_bounded(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast if it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of a dimension, never the
    fact side.  Beyond the bound the dimension is returned unmarked so Spark
    plans a shuffled join instead.
    """
    if dim.isStreaming:
        return dim
    rows = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if rows <= max_rows else dim


def zone_role(zones: DataFrame, role: str) -> DataFrame:
    """The zone dimension renamed for one trip end: ``<role>_locationid``, ``_borough``, ``_zone``."""
    return zones.select(
        F.col("locationid").alias(f"{role}_locationid"),
        F.col("borough").alias(f"{role}_borough"),
        F.col("zone").alias(f"{role}_zone"),
    )


def join_two_roles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Attach pickup and dropoff zones to trips with two inner equi-joins.

    ``zones`` is the (already filtered) dimension; it is checked once and the
    same broadcast serves both roles.  Trips with a null or unmatched id at
    either end drop out.
    """
    dim = broadcast_bounded(zones)
    return (trips
            .join(zone_role(dim, "pickup"), "pickup_locationid", "inner")
            .join(zone_role(dim, "dropoff"), "dropoff_locationid", "inner"))
