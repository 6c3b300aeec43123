"""Access to the input tables of a data folder, each read with its declared schema.

A data folder holds one Parquet file (or folder) per table, named ``<table>.parquet``.
Reading with the declared schema instead of the stored one means a job fails at planning time
if a table changes type, and no schema inference pass is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
