"""Approximate aggregates with stated error bounds.

``approx_count_distinct`` is HyperLogLog++ (mergeable partial sketches, one
per task and group), and ``percentile_approx`` is a Greenwald-Khanna summary
whose rank error is 1/accuracy.  Neither holds a group's values in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: errors above five
# times this are far outside its distribution.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column | str, rsd: float = DISTINCT_RSD) -> Column:
    """Estimated number of distinct non-null values."""
    return F.approx_count_distinct(c, rsd).cast("double")


def approx_quantiles(c: Column | str, quantiles: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of estimated quantiles of a numeric column."""
    return F.percentile_approx(c, list(quantiles), accuracy)
