"""Purchase jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.jobs.common import table
from corvid.plans import spending as plan
from corvid.session import fresh_dir


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.customer_spend(table(spark, data_dir, "purchases"))


def top_customer_spend(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    return plan.top_customer_spend(table(spark, data_dir, "purchases"), n)


def customer_id_normalise(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Id texts with their integer keys; texts without one are also written to quarantine."""
    result = plan.customer_id_normalise(table(spark, data_dir, "purchases"))
    out = quarantine_dir or fresh_dir(spark, "customer-id-quarantine")
    result.filter(F.col("customer_key").isNull()).write.mode("overwrite").parquet(out)
    return result


def purchases_parse_delimited(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    lines = plan.purchase_lines(table(spark, data_dir, "purchases"))
    return plan.parse_purchase_lines(lines, strict)


def reduce_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.reduce_all(table(spark, data_dir, "purchases"))


def top_values(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return plan.top_prices(table(spark, data_dir, "purchases"), n)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.price_quantiles(table(spark, data_dir, "purchases"))


def unusual_purchase_prices(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    return plan.unusual_prices(table(spark, data_dir, "purchases"), factor)
