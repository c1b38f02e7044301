"""Top-k and row limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a per-partition top-k and a merge."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_column: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k in ``rank_column``."""
    window = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(window)).where(F.col(rank_column) <= k)


def row_limit(df: DataFrame, n: int, order: Sequence[str] = ()) -> DataFrame:
    """Cap a frame at ``n`` rows.

    With ``order`` the kept rows are the first ``n`` by it, so a capped run is
    repeatable.
    """
    return (df.orderBy(*order) if order else df).limit(n)
