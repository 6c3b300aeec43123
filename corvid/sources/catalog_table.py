"""Managed tables in the session catalog."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def save_table(df: DataFrame, name: str) -> None:
    """Save ``df`` as managed table ``name``, replacing any earlier copy."""
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    df.write.mode("overwrite").format("parquet").saveAsTable(name)


def query_table(spark: SparkSession, name: str) -> DataFrame:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return spark.sql(f"SELECT * FROM {name}")
