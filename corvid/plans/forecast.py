"""Next-day forecasts of a station's maximum temperature, learned from earlier years.

A linear model estimates by how much the next day differs from the last one: from the distance to what
is usual for the station at that time of year, the last day's own change, and the season. Everything it
knows about stations and seasons comes from readings before the split date.
"""

from __future__ import annotations

from math import pi

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions import weather as w
from corvid.operators.joins import broadcast_if_small
from corvid.plans.weather import daily_maxima
from corvid.session import stored

FEATURES = ["below_usual", "last_change", "season_sin", "season_cos"]
#: Keeps coefficients small where few days were learned from, so that the forecast stays near the day before.
RIDGE = 0.01
LEAST_DAYS = 30


def _consecutive(days: DataFrame) -> DataFrame:
    """Each day with the maxima of the day before and of the one before that, null where there is none."""
    by_day = Window.partitionBy("station_id").orderBy(F.unix_date("day"))
    ago = lambda n: F.max("celsius").over(by_day.rangeBetween(-n, -n))
    return days.select("*", ago(1).alias("previous"), ago(2).alias("earlier"))


def next_day_forecast(readings: DataFrame, split_date: str = "2008-01-01") -> DataFrame:
    """``(station_id, date, actual_c, previous_c, forecast_c)`` for days from ``split_date`` on.

    A day has a row when it and the day before have a maximum. Stations without earlier readings are
    forecast from the day before and the season alone; with under ``LEAST_DAYS`` days to learn from, the
    forecast is the day before.
    """
    days = stored(_consecutive(daily_maxima(readings).select(
        "station_id", "day", w.celsius(F.col("tenths")).alias("celsius"))), "daily-maxima")
    split = F.lit(split_date).cast("date")
    usual = (days.filter(F.col("day") < split).groupBy("station_id", F.month("day").alias("month")).agg(F.avg("celsius").alias("usual")))
    angle = F.dayofyear("day") * (2 * pi / 365.25)
    rows = (days.filter("previous is not null").withColumn("month", F.month("day")).join(broadcast_if_small(usual), ["station_id", "month"], "left")
            .select("station_id", "day", "celsius", "previous", (F.col("celsius") - F.col("previous")).alias("change"),
                    F.coalesce(F.col("usual") - F.col("previous"), F.lit(0.0)).alias("below_usual"),
                    F.coalesce(F.col("previous") - F.col("earlier"), F.lit(0.0)).alias("last_change"),
                    F.sin(angle).alias("season_sin"), F.cos(angle).alias("season_cos")))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    known = vectors.filter(F.col("day") < split)
    later = vectors.filter(F.col("day") >= split)
    if known.limit(LEAST_DAYS).count() < LEAST_DAYS:
        guessed = later.withColumn("step", F.lit(0.0))
    else:
        model = LinearRegression(labelCol="change", predictionCol="step", solver="normal", regParam=RIDGE).fit(known)
        guessed = model.transform(later)
    return guessed.select("station_id", F.col("day").alias("date"), F.col("celsius").alias("actual_c"),
                          F.col("previous").alias("previous_c"), (F.col("previous") + F.col("step")).alias("forecast_c"))
