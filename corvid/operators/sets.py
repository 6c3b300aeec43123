"""Set and multiset operations on whole rows.

Rows compare with nulls equal to nulls throughout, as whole-row comparisons do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Both inputs, columns matched by name, duplicates kept."""
    return left.unionByName(right)


def intersection(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs."""
    return left.intersect(right.select(*left.columns))


def subtract_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` that occur nowhere in ``right``; a repeated left row stays repeated.

    Unlike ``exceptAll`` (which removes one left copy per right copy) and ``subtract`` (which
    also removes left duplicates), this is a null-safe anti join on every column.
    """
    distinct_right = right.select(*left.columns).distinct()
    cond = None
    for c in left.columns:
        term = left[c].eqNullSafe(distinct_right[c])
        cond = term if cond is None else cond & term
    return left.join(distinct_right, cond, "left_anti")


def result_diff(left: DataFrame, right: DataFrame, side: str = "side") -> DataFrame:
    """Rows on which two results disagree as multisets, tagged ``left_only`` or ``right_only``.

    A row held ``a`` times on the left and ``b`` times on the right appears ``a - b`` times as
    ``left_only`` or ``b - a`` times as ``right_only``.
    """
    right = right.select(*left.columns)
    only_left = left.exceptAll(right).select(F.lit("left_only").alias(side), *left.columns)
    only_right = right.exceptAll(left).select(F.lit("right_only").alias(side), *left.columns)
    return only_left.unionByName(only_right)
