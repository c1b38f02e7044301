"""Keeping one row per key.

The kept row is the first by an explicit ordering, so reruns and different
input orders keep the same row.  Catalyst turns ``row_number() = 1`` into a
``WindowGroupLimit`` that drops losers before and after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row first by ``order``, ascending with nulls last.

    Null key values form their own group, as in SQL ``PARTITION BY``.
    """
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    rank = "__row_in_key"
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) == 1).drop(rank)
