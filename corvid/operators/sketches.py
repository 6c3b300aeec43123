"""Approximate aggregates with bounded state per group.

``distinct_estimate`` uses HyperLogLog++ (``approx_count_distinct``) with a 2% target standard
error, about 4 KB of state per group. ``quantile_estimates`` uses Spark's Greenwald-Khanna
summary through ``percentile_approx``; with accuracy ``a`` the rank error is at most ``n / a``.
``frequent_items`` reports the items above a share of all occurrences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.02
QUANTILE_ACCURACY = 10_000


def distinct_estimate(col: Column, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(col, rsd)


def quantile_estimates(col: Column, qs: Sequence[float],
                       accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of approximate quantiles of ``col``, each a value that occurs in the group."""
    return F.percentile_approx(col, list(qs), accuracy)


def frequent_items(items: DataFrame, item: str, share: float) -> DataFrame:
    """``(item, count)`` for items making up at least ``share`` of all rows of ``items``.

    The counts are exact: per-item counts are combined map-side and only items at or above the
    threshold are kept, so the reported count never exceeds the true one and every qualifying
    item appears. The total is one scalar taken in a separate pass.
    """
    counts = items.groupBy(item).agg(F.count(F.lit(1)).alias("count"))
    total = items.count()
    return counts.filter(F.col("count") >= F.lit(float(total) * share)).select(item, "count")
