"""Weather-station analyses over daily readings in tenths of a unit.

``measure_type`` is compared exactly (``tmax`` or ``TMAX `` is another element). A value is
measured when it is not null and not -9999; it is valid when it is also unflagged by the
quality check. Where repeated rows must count once, whole identical rows are removed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions import weather as w
from corvid.operators.quantiles import least_reaching
from corvid.operators.ranking import ranked
from corvid.operators.sketches import quantile_estimates
from corvid.operators.validation import tag_rows

UNITS = ("C", "F")
MODES = ("MIN", "MAX")


def check_unit_mode(unit: str, mode: str) -> tuple[str, str]:
    """Normalise a unit (C or F) and mode (Min or Max), ignoring case; anything else fails."""
    u, m = str(unit).strip().upper(), str(mode).strip().upper()
    if u not in UNITS:
        raise ValueError(f"unknown unit {unit!r}; expected C or F")
    if m not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected Min or Max")
    return u, m


def station_extreme_report(readings: DataFrame, unit: str = "C", mode: str = "MIN") -> DataFrame:
    """Per station: lowest TMIN or highest TMAX in the unit, to 2 places, and a report line."""
    u, m = check_unit_mode(unit, mode)
    element = "TMIN" if m == "MIN" else "TMAX"
    agg = F.min if m == "MIN" else F.max
    extremes = (readings.filter((F.col("measure_type") == element) & w.has_value(F.col("temperature")))
                .groupBy("station_id").agg(agg("temperature").alias("_t")))
    value = F.round(w.convert(F.col("_t"), u), 2)
    return (extremes.select("station_id", value.alias("temperature"))
            .withColumn("report", w.report_line(F.col("station_id"), F.col("temperature"), m, u))
            .orderBy("station_id"))


def _station_extremes(readings: DataFrame, element: str, kind: str) -> DataFrame:
    agg = F.min if kind == "min" else F.max
    extremes = (readings.filter((F.col("measure_type") == element) & w.has_value(F.col("temperature")))
                .groupBy("station_id").agg(agg("temperature").alias("_t")))
    out = extremes.select("station_id",
                          F.round(w.celsius(F.col("_t")), 2).alias(f"{kind}_C"),
                          F.round(w.fahrenheit(F.col("_t")), 2).alias(f"{kind}_F"))
    return ranked(out, [F.asc(f"{kind}_F"), F.asc("station_id")])


def station_min_temps(readings: DataFrame) -> DataFrame:
    """Per station, the lowest TMIN in both units; coldest first."""
    return _station_extremes(readings, "TMIN", "min")


def station_max_temps(readings: DataFrame) -> DataFrame:
    """Per station, the highest TMAX in both units, ordered by Fahrenheit ascending."""
    return _station_extremes(readings, "TMAX", "max")


def _valid_temps(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("measure_type").isin("TMAX", "TMIN")
                           & w.is_valid(F.col("temperature"), F.col("q_flag")))


def station_daily_range(readings: DataFrame) -> DataFrame:
    """Per station and day with a valid TMAX and TMIN: both in Celsius and their spread."""
    is_max = F.col("measure_type") == "TMAX"
    daily = (_valid_temps(readings).groupBy("station_id", "date")
             .agg(F.max(F.when(is_max, F.col("temperature"))).alias("_max"),
                  F.min(F.when(~is_max, F.col("temperature"))).alias("_min")))
    both = daily.filter(F.col("_max").isNotNull() & F.col("_min").isNotNull())
    return both.select(
        "station_id", w.to_calendar_date(F.col("date")).alias("date"),
        w.celsius(F.col("_max")).alias("tmax_c"), w.celsius(F.col("_min")).alias("tmin_c"),
        (w.celsius(F.col("_max")) - w.celsius(F.col("_min"))).alias("range_c"))


def station_yearly_extremes(readings: DataFrame) -> DataFrame:
    """Per station and year: lowest valid TMIN, highest valid TMAX and days with either.

    Readings are first reduced to one row per station and day, so the day count is a plain
    count in the second aggregate instead of a distinct count.
    """
    is_max = F.col("measure_type") == "TMAX"
    daily = (_valid_temps(readings).groupBy("station_id", "date")
             .agg(F.max(F.when(is_max, F.col("temperature"))).alias("_max"),
                  F.min(F.when(~is_max, F.col("temperature"))).alias("_min")))
    yearly = daily.groupBy("station_id", w.year_of(F.col("date")).alias("year")).agg(
        F.min("_min").alias("_min"), F.max("_max").alias("_max"),
        F.count(F.lit(1)).alias("n_days"))
    return yearly.select("station_id", "year", w.celsius(F.col("_min")).alias("min_c"),
                         w.celsius(F.col("_max")).alias("max_c"), "n_days")


def station_monthly_means(readings: DataFrame) -> DataFrame:
    """Per station and month: mean valid TMAX and TMIN in Celsius, identical rows once."""
    is_max = F.col("measure_type") == "TMAX"
    t = F.col("temperature").cast("double")
    monthly = (_valid_temps(readings.distinct())
               .groupBy("station_id", w.first_of_month(F.col("date")).alias("month"))
               .agg(F.avg(F.when(is_max, t)).alias("_tmax"), F.avg(F.when(~is_max, t)).alias("_tmin"),
                    F.count(F.when(is_max, 1)).alias("n_tmax"),
                    F.count(F.when(~is_max, 1)).alias("n_tmin")))
    return monthly.select("station_id", "month", (F.col("_tmax") / 10.0).alias("mean_tmax_c"),
                          (F.col("_tmin") / 10.0).alias("mean_tmin_c"), "n_tmax", "n_tmin")


def station_yearly_precipitation(readings: DataFrame) -> DataFrame:
    """Per station and year: total valid PRCP in millimetres, identical rows once."""
    prcp = readings.filter((F.col("measure_type") == "PRCP")
                           & w.is_valid(F.col("temperature"), F.col("q_flag"))).distinct()
    daily = prcp.groupBy("station_id", "date").agg(
        F.sum(F.col("temperature").cast("double")).alias("_tenths"))
    yearly = daily.groupBy("station_id", w.year_of(F.col("date")).alias("year")).agg(
        F.sum("_tenths").alias("_tenths"), F.count(F.lit(1)).alias("n_days"))
    return yearly.select("station_id", "year", (F.col("_tenths") / 10.0).alias("total_mm"), "n_days")


def daily_maxima(readings: DataFrame) -> DataFrame:
    """``(station_id, day, tenths)``: the highest valid TMAX of each station and real calendar day."""
    valid = readings.filter((F.col("measure_type") == "TMAX") & w.is_valid(F.col("temperature"), F.col("q_flag")))
    return (valid.select("station_id", w.to_calendar_date(F.col("date")).alias("day"), "temperature").filter("day is not null")
            .groupBy("station_id", "day").agg(F.max("temperature").alias("tenths")))


def station_warm_spells(readings: DataFrame, percent: int = 90, min_days: int = 3) -> DataFrame:
    """Per station, runs of at least ``min_days`` calendar days that were warmer than usual for it.

    A day is warm when its maximum exceeds the smallest one that ``percent`` of the station's days do
    not exceed. A day without a maximum ends a run.
    """
    days = daily_maxima(readings)
    limits = least_reaching(days, ["station_id"], "tenths", percent, "limit")
    warm = days.join(limits, "station_id").filter("tenths > limit")
    # Days of a run are as far apart as their positions, so the difference names the run.
    position = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    spells = (warm.withColumn("run", F.date_sub("day", position)).groupBy("station_id", "run", "limit")
              .agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.count(F.lit(1)).alias("n_days"), F.max("tenths").alias("peak")))
    return spells.filter(F.col("n_days") >= min_days).select(
        "station_id", "start_date", "end_date", "n_days", w.celsius(F.col("peak")).alias("peak_c"), w.celsius(F.col("limit")).alias("threshold_c"))


BAD_DATE = "bad_date"
UNKNOWN_ELEMENT = "unknown_element"
MISSING = "missing"
QUALITY_FLAG = "quality_flag"


def quarantine_readings(readings: DataFrame) -> DataFrame:
    """Every reading with a status: its first failed check, ``duplicate`` or ``ok``."""
    checks = [
        (BAD_DATE, w.to_calendar_date(F.col("date")).isNull()),
        (UNKNOWN_ELEMENT, ~F.col("measure_type").isin(*w.ELEMENTS)),
        (MISSING, ~w.has_value(F.col("temperature"))),
        (QUALITY_FLAG, F.col("q_flag").isNotNull()),
    ]
    return tag_rows(readings, checks)


def station_temp_quantiles(readings: DataFrame, qs=(0.1, 0.5, 0.9)) -> DataFrame:
    """Per station and element: approximate quantiles of valid temperatures in Celsius."""
    q = quantile_estimates(w.celsius(F.col("temperature")), qs)
    out = (_valid_temps(readings).groupBy("station_id", "measure_type")
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    names = [f"p{round(x * 100)}" for x in qs]
    return out.select("station_id", "measure_type", "n",
                      *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def station_month_grid(readings: DataFrame, first_year: int = 2000, last_year: int = 2009) -> DataFrame:
    """Every (station, month) of the span with the station's row count in that month.

    Each distinct station is expanded into the span's months by a generator, not by joining
    with a month table, and the per-month counts are joined on (station, month).
    """
    start, end = first_year * 100 + 1, last_year * 100 + 12
    counts = (readings.select("station_id", w.month_key(F.col("date")).alias("_ym"))
              .filter(F.col("_ym").between(start, end))
              .groupBy("station_id", "_ym").agg(F.count(F.lit(1)).alias("n_rows")))
    months = F.sequence(F.make_date(F.lit(first_year), F.lit(1), F.lit(1)),
                        F.make_date(F.lit(last_year), F.lit(12), F.lit(1)), F.expr("INTERVAL 1 MONTH"))
    grid = (readings.select("station_id").distinct()
            .select("station_id", F.explode(months).alias("month"))
            .withColumn("_ym", F.year("month") * 100 + F.month("month")))
    return (grid.join(counts, ["station_id", "_ym"], "left")
            .select("station_id", "month", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))


_TENTHS_VALID = "temperature IS NOT NULL AND temperature <> -9999"

STATION_WARM_SPELLS_SQL = """
WITH d AS (SELECT station_id, try_strptime(date::VARCHAR, '%Y%m%d')::DATE AS day, max(temperature)::DOUBLE / 10 AS c
           FROM readings WHERE measure_type = 'TMAX' AND temperature <> -9999 AND q_flag IS NULL GROUP BY ALL HAVING day IS NOT NULL),
l AS (SELECT station_id, quantile_disc(c, 0.9) AS threshold_c FROM d GROUP BY station_id),
w AS (SELECT *, day - row_number() OVER (PARTITION BY station_id ORDER BY day)::INTEGER AS run
      FROM d JOIN l USING (station_id) WHERE c > threshold_c)
SELECT station_id, min(day) AS start_date, max(day) AS end_date, count(*) AS n_days, max(c) AS peak_c, threshold_c
FROM w GROUP BY station_id, run, threshold_c HAVING count(*) >= 3
"""

STATION_EXTREME_REPORT_SQL = f"""
SELECT station_id, round(min(temperature)::DOUBLE / 10, 2) AS temperature,
       station_id || ' Min temperature: ' || printf('%.2f', round(min(temperature)::DOUBLE / 10, 2)) || ' C' AS report
FROM readings WHERE measure_type = 'TMIN' AND {_TENTHS_VALID}
GROUP BY station_id ORDER BY station_id
"""

_EXT = """
WITH e AS (SELECT station_id, {agg}(temperature)::DOUBLE AS t FROM readings
           WHERE measure_type = '{element}' AND """ + _TENTHS_VALID + """ GROUP BY station_id)
SELECT station_id, round(t / 10, 2) AS {kind}_C, round((t * 9 + 1600) / 50, 2) AS {kind}_F,
       row_number() OVER (ORDER BY round((t * 9 + 1600) / 50, 2), station_id) AS rank
FROM e
"""
STATION_MIN_TEMPS_SQL = _EXT.format(agg="min", element="TMIN", kind="min")
STATION_MAX_TEMPS_SQL = _EXT.format(agg="max", element="TMAX", kind="max")

_VALID = f"measure_type IN ('TMAX', 'TMIN') AND {_TENTHS_VALID} AND q_flag IS NULL"

STATION_DAILY_RANGE_SQL = f"""
WITH d AS (
  SELECT station_id, date,
         max(temperature) FILTER (WHERE measure_type = 'TMAX')::DOUBLE AS mx,
         min(temperature) FILTER (WHERE measure_type = 'TMIN')::DOUBLE AS mn
  FROM readings WHERE {_VALID} GROUP BY station_id, date)
SELECT station_id, try_strptime(date::VARCHAR, '%Y%m%d')::DATE AS date,
       mx / 10 AS tmax_c, mn / 10 AS tmin_c, mx / 10 - mn / 10 AS range_c
FROM d WHERE mx IS NOT NULL AND mn IS NOT NULL
"""

STATION_YEARLY_EXTREMES_SQL = f"""
SELECT station_id, (date // 10000)::INTEGER AS year,
       min(temperature) FILTER (WHERE measure_type = 'TMIN')::DOUBLE / 10 AS min_c,
       max(temperature) FILTER (WHERE measure_type = 'TMAX')::DOUBLE / 10 AS max_c,
       count(DISTINCT date) AS n_days
FROM readings WHERE {_VALID} GROUP BY ALL
"""

STATION_MONTHLY_MEANS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM readings)
SELECT station_id, make_date((date // 10000)::INTEGER, ((date // 100) % 100)::INTEGER, 1) AS month,
       avg(temperature) FILTER (WHERE measure_type = 'TMAX') / 10 AS mean_tmax_c,
       avg(temperature) FILTER (WHERE measure_type = 'TMIN') / 10 AS mean_tmin_c,
       count(*) FILTER (WHERE measure_type = 'TMAX') AS n_tmax,
       count(*) FILTER (WHERE measure_type = 'TMIN') AS n_tmin
FROM d WHERE {_VALID} GROUP BY ALL
"""

STATION_YEARLY_PRECIPITATION_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM readings
           WHERE measure_type = 'PRCP' AND {_TENTHS_VALID} AND q_flag IS NULL)
SELECT station_id, (date // 10000)::INTEGER AS year, sum(temperature::DOUBLE) / 10 AS total_mm,
       count(DISTINCT date) AS n_days
FROM d GROUP BY ALL
"""

READINGS_QUARANTINE_SQL = f"""
SELECT *, CASE
    WHEN try_strptime(date::VARCHAR, '%Y%m%d') IS NULL OR length(date::VARCHAR) <> 8 THEN 'bad_date'
    WHEN measure_type NOT IN ('TMAX', 'TMIN', 'PRCP') THEN 'unknown_element'
    WHEN NOT ({_TENTHS_VALID}) THEN 'missing'
    WHEN q_flag IS NOT NULL THEN 'quality_flag'
    WHEN row_number() OVER (PARTITION BY station_id, date, measure_type, temperature, m_flag,
                            q_flag, s_flag, obs_time) > 1 THEN 'duplicate'
    ELSE 'ok' END AS status
FROM readings
"""

CARTESIAN_SQL = """
WITH s AS (SELECT DISTINCT station_id FROM readings),
m AS (SELECT (DATE '2000-01-01' + INTERVAL (i) MONTH)::DATE AS month FROM range(120) t(i)),
c AS (SELECT station_id, make_date((date // 10000)::INTEGER, ((date // 100) % 100)::INTEGER, 1) AS month,
             count(*) AS n FROM readings WHERE date BETWEEN 20000101 AND 20091231 GROUP BY ALL)
SELECT s.station_id, m.month, coalesce(c.n, 0) AS n_rows
FROM s CROSS JOIN m LEFT JOIN c ON c.station_id = s.station_id AND c.month = m.month
"""

READINGS_FOUR_SQL = "SELECT station_id, date, measure_type, temperature FROM readings"
READINGS_BY_YEAR_SQL = "SELECT *, (date // 10000)::INTEGER AS year FROM readings"
