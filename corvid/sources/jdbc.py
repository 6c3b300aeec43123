"""Parallel reads of a relational table through Spark's JDBC connector."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                partitions: int, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` as ``partitions`` parallel range queries on numeric ``column``.

    The bounds only shape the ranges: the first range also takes values below ``lower`` and
    nulls, the last takes values from ``upper`` up, so no row is lost whatever the bounds.
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    if upper < lower:
        raise ValueError("upper bound below lower bound")
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(properties or {}))


def write_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                column_types: str | None = None, mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))
