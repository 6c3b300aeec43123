"""Exact quantiles per group from counted values.

Equal values are counted before anything is ordered, so a group with most of the rows costs no more
than its distinct values, and counting combines them where they lie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _cumulated(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Distinct values per group with ``_upto``, the rows at or below each, ``_n`` of it, and ``_all`` of the group."""
    counted = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.withColumns({"_upto": F.sum("_n").over(running), "_all": F.sum("_n").over(group)})


def middle_sums(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Per group, the sum of the two middle values: twice the median, and exact for integers.

    With an odd number of values the middle one counts twice. Null values are left out, and so are
    groups without others.
    """
    at = lambda position: (F.col("_upto") - F.col("_n") < position) & (position <= F.col("_upto"))
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    return _cumulated(df, keys, value).groupBy(*keys).agg(
        (F.max(F.when(at(low), F.col(value))) + F.max(F.when(at(high), F.col(value)))).alias(name))


def least_reaching(df: DataFrame, keys: Sequence[str], value: str, percent: int, name: str) -> DataFrame:
    """Per group, the smallest value that at least ``percent`` of its values do not exceed."""
    return (_cumulated(df, keys, value).filter(100 * F.col("_upto") >= percent * F.col("_all"))
            .groupBy(*keys).agg(F.min(value).alias(name)))
