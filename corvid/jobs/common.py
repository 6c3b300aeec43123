"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.plans.catalog import movie_titles
from corvid.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one title lookup every rating job uses."""
    return movie_titles(read_table(spark, data_dir, "movie_catalog"))
