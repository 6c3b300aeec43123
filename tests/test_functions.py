"""Column functions on small rows built here, odd cases included."""

import pytest
from pyspark.sql import functions as F
from corvid.functions.text import ascii_words, split_tokens, unicode_words
from corvid.functions.weather import fahrenheit, to_calendar_date


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_split_tokens_follow_java_split(spark):
    lines = ["The cat, the hat.", '"The end"', "", "...", "don't café a_b 42", "a--b", "  x  "]
    got = [r[0] for r in one_col(spark, lines).select(split_tokens(F.col("v"))).collect()]
    assert got == [["the", "cat", "the", "hat"], ["", "the", "end"], [""], [],
                   ["don", "t", "caf", "a_b", "42"], ["a", "b"], ["", "x"]]


def test_ascii_words_never_empty(spark):
    got = [r[0] for r in one_col(spark, ["3.14 Don't", "", "ÆRØ ok"]).select(ascii_words(F.col("v"))).collect()]
    assert got == [["3", "14", "don", "t"], [], ["r", "ok"]]


def test_unicode_words_full_lower_case(spark):
    # Mixed-script words made up for the test.
    rows = ["STRASSE Straße Ærø", "ΟΔΟΣ naïve 日本語 🙂 x_1"]
    got = [r[0] for r in one_col(spark, rows).select(unicode_words(F.col("v"))).collect()]
    assert got == [["strasse", "straße", "ærø"], ["οδος", "naïve", "日本語", "x_1"]]


def test_unicode_equals_ascii_on_ascii_text(spark):
    rows = ["Hello, World! a_b 42", "don't stop"]
    df = one_col(spark, rows)
    a = df.select(ascii_words(F.col("v"))).collect()
    u = df.select(unicode_words(F.col("v"))).collect()
    assert a == u


def test_calendar_dates(spark):
    df = spark.createDataFrame([(20000229,), (20010229,), (20001301,), (20000100,), (19991231,)], "d int")
    got = [r[0] for r in df.select(to_calendar_date(F.col("d")).cast("string")).collect()]
    assert got == ["2000-02-29", None, None, None, "1999-12-31"]


def test_fahrenheit_exact(spark):
    df = spark.createDataFrame([(-155.0,), (12.0,), (0.0,)], "t float")
    got = [r[0] for r in df.select(F.round(fahrenheit(F.col("t")), 2)).collect()]
    assert got == [4.1, 34.16, 32.0]
