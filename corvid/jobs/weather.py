"""Weather jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.jobs.common import table
from corvid.operators.validation import read_split, write_split
from corvid.plans import forecast, roundtrips
from corvid.plans import weather as plan
from corvid.session import fresh_dir


def station_extreme_report(spark: SparkSession, data_dir: str, unit: str = "C",
                           mode: str = "Min") -> DataFrame:
    plan.check_unit_mode(unit, mode)
    return plan.station_extreme_report(table(spark, data_dir, "readings"), unit, mode)


def station_min_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.station_min_temps(table(spark, data_dir, "readings"))


def station_max_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.station_max_temps(table(spark, data_dir, "readings"))


def station_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.station_daily_range(table(spark, data_dir, "readings"))


def station_yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.station_yearly_extremes(table(spark, data_dir, "readings"))


def station_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.station_monthly_means(table(spark, data_dir, "readings"))


def station_yearly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.station_yearly_precipitation(table(spark, data_dir, "readings"))


def approx_station_temp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.station_temp_quantiles(table(spark, data_dir, "readings"))


def cartesian(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.station_month_grid(table(spark, data_dir, "readings"))


def readings_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag every reading, write ``ok`` rows to ``clean`` and the rest to ``quarantine``."""
    out = out_dir or fresh_dir(spark, "readings-quarantine")
    tagged = plan.quarantine_readings(table(spark, data_dir, "readings"))
    write_split(spark, tagged, f"{out}/clean", f"{out}/quarantine", f"{out}/counts")
    return read_split(spark, tagged.schema, f"{out}/clean", f"{out}/quarantine")


def readings_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return roundtrips.readings_csv_schema(spark, table(spark, data_dir, "readings"),
                                          fresh_dir(spark, "readings-csv"))


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return roundtrips.readings_parquet_by_year(spark, table(spark, data_dir, "readings"),
                                               fresh_dir(spark, "readings-by-year"))


def station_warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.station_warm_spells(table(spark, data_dir, "readings"))


def next_day_temperature_forecast(spark: SparkSession, data_dir: str, split_date: str = "2008-01-01") -> DataFrame:
    return forecast.next_day_forecast(table(spark, data_dir, "readings"), split_date)
