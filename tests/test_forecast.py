"""Next-day forecasts: better than the day before, and without sight of later days."""

import os
from datetime import date, timedelta

import pytest

from corvid.jobs.weather import next_day_temperature_forecast
from corvid.plans.forecast import _consecutive, next_day_forecast
from corvid.tables import read_table
from tests.helpers import rows_of_spark


def errors(rows):
    """Mean squared errors of the forecast and of the day before."""
    return [sum((r.actual_c - r[c]) ** 2 for r in rows) / len(rows) for c in ("forecast_c", "previous_c")]


@pytest.mark.parametrize("name", ["sf0.01", "sf0.001", "odd"])
def test_beats_the_day_before(spark, data_root_dir, name):
    data = os.path.join(data_root_dir, name)
    rows = next_day_temperature_forecast(spark, data).collect()
    forecast, previous = errors(rows)
    assert rows and forecast < previous
    assert len({(r.station_id, r.date) for r in rows}) == len(rows)


def test_later_days_change_nothing(spark, sf001):
    readings = read_table(spark, sf001, "readings")
    later = "2009-06-01"
    whole = next_day_forecast(readings).filter(f"date < '{later}'")
    early = next_day_forecast(readings.filter("date < 20090601"))
    assert sorted(rows_of_spark(whole)) == sorted(rows_of_spark(early))


def test_few_or_no_days(spark):
    days = [date(2008, 2, 27) + timedelta(days=i) for i in range(4)]
    rows = [("S", int(d.strftime("%Y%m%d")), "TMAX", 10.0 * i, None) for i, d in enumerate(days)]
    readings = spark.createDataFrame(rows + [("S", 20080230, "TMAX", 1.0, None)],
                                     "station_id string, date int, measure_type string, temperature float, q_flag string")
    found = [(str(r.date), r.actual_c, r.forecast_c) for r in next_day_forecast(readings).orderBy("date").collect()]
    assert found == [("2008-02-28", 1.0, 0.0), ("2008-02-29", 2.0, 1.0), ("2008-03-01", 3.0, 2.0)]
    assert next_day_forecast(readings.limit(0)).count() == 0


def test_days_before_need_no_join(spark):
    rows = [("a", date(2007, 1, d), float(d)) for d in (1, 2, 3, 5, 6)] + [("b", date(2007, 1, 4), 9.0)]
    days = _consecutive(spark.createDataFrame(rows, "station_id string, day date, celsius double"))
    assert "Join" not in days._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.station_id, r.day.day, r.previous, r.earlier) for r in days.collect()) == [
        ("a", 1, None, None), ("a", 2, 1.0, None), ("a", 3, 2.0, 1.0), ("a", 5, None, 3.0), ("a", 6, 5.0, None), ("b", 4, None, None)]
