"""Weather readings: validity, unit conversion, calendar dates and report lines.

Temperatures are stored in tenths of a degree Celsius. Fahrenheit is computed as
``(tenths * 9 + 1600) / 50``, which equals ``tenths / 10 * 9 / 5 + 32`` exactly and has at most
two decimals, so rounding to two places never meets a half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = -9999.0
ELEMENTS = ("TMAX", "TMIN", "PRCP")


def has_value(temperature: Column) -> Column:
    """True when the reading holds a measurement (not null and not the -9999 marker)."""
    return temperature.isNotNull() & (temperature != F.lit(MISSING))


def is_valid(temperature: Column, q_flag: Column | None = None) -> Column:
    """A measured value that passed the quality check (``q_flag`` null)."""
    cond = has_value(temperature)
    if q_flag is not None:
        cond = cond & q_flag.isNull()
    return cond


def celsius(tenths: Column) -> Column:
    return tenths.cast("double") / F.lit(10.0)


def fahrenheit(tenths: Column) -> Column:
    return (tenths.cast("double") * F.lit(9.0) + F.lit(1600.0)) / F.lit(50.0)


def convert(tenths: Column, unit: str) -> Column:
    return celsius(tenths) if unit == "C" else fahrenheit(tenths)


def year_of(date: Column) -> Column:
    """Year of a ``yyyyMMdd`` integer."""
    return (date / F.lit(10000)).cast("int")


def month_key(date: Column) -> Column:
    """``yyyyMM`` of a ``yyyyMMdd`` integer."""
    return (date / F.lit(100)).cast("int")


def to_calendar_date(date: Column) -> Column:
    """DATE of a ``yyyyMMdd`` integer, or null when it names no real calendar day."""
    y = year_of(date)
    m = month_key(date) % 100
    d = date % 100
    last_day = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(
        (y >= 1) & (y <= 9999) & (m >= 1) & (m <= 12) & (d >= 1),
        F.when(d <= last_day, F.make_date(y, m, d)))


def first_of_month(date: Column) -> Column:
    """First day of the month of a ``yyyyMMdd`` integer (null for an impossible month)."""
    y = year_of(date)
    m = month_key(date) % 100
    return F.when((y >= 1) & (y <= 9999) & (m >= 1) & (m <= 12), F.make_date(y, m, F.lit(1)))


def report_line(station: Column, value: Column, mode: str, unit: str) -> Column:
    """``<station> Min temperature: 4.10 F``: the value with exactly two decimals."""
    label = "Min" if mode == "MIN" else "Max"
    return F.format_string(f"%s {label} temperature: %.2f {unit}", station, value)
