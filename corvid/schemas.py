"""Declared record types of the input tables and a check that conforms a table to one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
])

MOVIE_CATALOG = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("raw_line", T.BinaryType()),
])

PEOPLE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("friends", T.IntegerType()),
])

FRIENDSHIPS = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("friend_id", T.LongType()),
    T.StructField("since", T.TimestampNTZType()),
])

READINGS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("date", T.IntegerType()),
    T.StructField("measure_type", T.StringType()),
    T.StructField("temperature", T.FloatType()),
    T.StructField("m_flag", T.StringType()),
    T.StructField("q_flag", T.StringType()),
    T.StructField("s_flag", T.StringType()),
    T.StructField("obs_time", T.StringType()),
])

# The four declared fields of a weather line; the remaining fields of a line are surplus.
READINGS_DECLARED = T.StructType(READINGS.fields[:4])

PURCHASES = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
])

BOOK_LINES = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

PLAYS = T.StructType([
    T.StructField("arrival_no", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
])

TABLES = {
    "plays": PLAYS,
    "ratings": RATINGS,
    "movie_catalog": MOVIE_CATALOG,
    "people": PEOPLE,
    "friendships": FRIENDSHIPS,
    "readings": READINGS,
    "purchases": PURCHASES,
    "book_lines": BOOK_LINES,
}

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def _castable(source: T.DataType, target: T.DataType) -> bool:
    if source == target or isinstance(source, T.NullType):
        return True
    if isinstance(target, T.StringType):
        return not isinstance(source, (T.ArrayType, T.MapType, T.StructType, T.BinaryType))
    if isinstance(target, _NUMERIC):
        return isinstance(source, (*_NUMERIC, T.StringType, T.BooleanType))
    if isinstance(target, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return isinstance(source, (T.StringType, T.TimestampType, T.TimestampNTZType, T.DateType))
    return False


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match ``df`` to a record type by column name, ignoring case, and cast to it.

    A missing column or one of an incompatible type fails at once, naming the column. Values
    that cannot be cast unchanged (the text ``abc`` or 2.7 for an integer field) fail the job when
    the rows are read, again naming the column. Declared columns come first, in declared order,
    followed by any extra columns unchanged.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    projected: list[Column] = []
    checks: list[Column] = []
    used = set()
    for field in schema.fields:
        actual = by_lower.get(field.name.lower())
        if actual is None:
            raise ValueError(f"column {field.name!r} is missing from the input")
        if not _castable(actual.dataType, field.dataType):
            raise ValueError(
                f"column {field.name!r} has type {actual.dataType.simpleString()}, "
                f"which cannot be cast to {field.dataType.simpleString()}")
        used.add(actual.name)
        src = F.col(f"`{actual.name}`")
        if actual.dataType == field.dataType:
            projected.append(src.alias(field.name))
            continue
        casted = src.try_cast(field.dataType)
        same = casted.isNotNull()
        if isinstance(actual.dataType, _NUMERIC) and isinstance(field.dataType, _NUMERIC):
            same = same & (casted.cast(actual.dataType) == src)
        checks.append(F.assert_true(src.isNull() | same,
                                    f"column {field.name!r} holds a value that is not "
                                    f"{field.dataType.simpleString()}"))
        projected.append(casted.alias(field.name))
    extras = [F.col(f"`{f.name}`") for f in df.schema.fields if f.name not in used]
    out = df
    for check in checks:
        out = out.filter(check.isNull())
    return out.select(*projected, *extras)
