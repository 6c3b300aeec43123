"""The analyses on small tables written in this file, with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from corvid.plans import people, ratings, spending, text, weather

# Made-up people, ratings, readings and purchases for the tests below.
PEOPLE = [(0, "Ada", 12, 10), (1, "Bo", 13, 2), (2, "Cy", 13, 3), (3, "Di", 18, 7),
          (4, "Ed-Lee", 19, 1), (5, "Flo", 19, 2), (6, "Gus", 19, 2), (7, "Hal", 20, 7),
          (8, None, None, 4), (9, " Ivy ", 30, None), (10, "Jo", -1, -7), (11, "Kai", -1, 0)]
RATINGS = [(1, 10, 5, 1000), (2, 10, 4, 1001), (3, 10, 4, 1002), (1, 20, 5, 1003),
           (2, 30, 1, 1004), (3, 30, 2, 1005), (3, 99, 3, 1006), (3, 99, 3, 1006),
           (4, 10, None, 1007), (4, 20, 0, None)]
CATALOG = [b"10|Caf\xe9 Noir (1990)|x", b'20|"Quoted" Title|x', b"30|Old Name|x", b"30|New Name|x",
           b"40", b"50|", b"60||x", b"x70|Bad|x", b"", b"movie id|movie title", b" 80|Blank|x",
           b"90|Carriage\r"]
READINGS = [("S1", 19000101, "TMAX", -70.0), ("S1", 19000101, "TMIN", -140.0),
            ("S1", 19000102, "TMIN", -155.0), ("S1", 19000102, "TMAX", 12.0),
            ("S2", 19000101, "TMIN", 0.0), ("S2", 19000101, "PRCP", -999.0),
            ("S3", 19000101, "PRCP", 5.0), ("S2", 19000103, "TMIN", -9999.0), ("S2", 19000104, "tmin", -500.0)]
PURCHASES = [("1", 100, 10.25), ("1", 101, 20.25), ("2", 100, 30.50), ("07", 102, 1.00),
             ("7", 103, 2.50), (" 7 ", 104, None), ("N/A", None, 4.0), ("", 105, -1.0)]
LINES = [(1, 1, "The cat, the hat."), (1, 2, '"The end"'), (1, 3, ""), (1, 4, "..."),
         (1, 5, "don't café a_b 42")]


@pytest.fixture
def people_df(spark):
    return spark.createDataFrame(PEOPLE, "id long, name string, age int, friends int")


@pytest.fixture
def ratings_df(spark):
    return spark.createDataFrame(RATINGS, "user_id long, movie_id long, rating int, timestamp long")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_averages(people_df):
    assert rows(people.avg_friends_int_div(people_df)) == [
        (12, 10, 1), (18, 7, 2), (20, 7, 3), (None, 4, 4), (13, 2, 5), (19, 1, 6), (-1, -3, 7), (30, None, 8)]
    assert rows(people.avg_friends_sql_cast(people_df)) == rows(people.avg_friends_int_div(people_df))
    exact = dict((a, v) for a, v, _ in rows(people.avg_friends_exact(people_df)))
    assert exact[13] == 2.5 and exact[19] == pytest.approx(5 / 3) and exact[-1] == -3.5
    rounded = dict((a, v) for a, v, _ in rows(people.avg_friends_rounded(people_df)))
    assert rounded[13] == 3.0 and rounded[19] == 2.0 and rounded[-1] == -4.0 and rounded[30] is None


def test_teenagers_both_forms(people_df):
    sql_ids = sorted(r.id for r in people.teenagers_sql(people_df).collect())
    udf_ids = sorted(r.id for r in people.teenagers_udf(people_df).collect())
    assert sql_ids == udf_ids == [1, 2, 3, 4, 5, 6]


def test_age_histogram(people_df):
    assert rows(people.age_histogram(people_df))[:3] == [(19, 3, 1), (-1, 2, 2), (13, 2, 3)]


def test_histogram_and_popular(ratings_df):
    assert rows(ratings.rating_histogram(ratings_df)) == [(None, 1), (0, 1), (1, 1), (2, 1), (3, 2), (4, 2), (5, 2)]
    assert rows(ratings.popular_movies(ratings_df, n=2)) == [(10, 4, 1), (20, 2, 2)]


def test_duplicates_across_chunks(spark):
    from corvid.operators.validation import tag_rows
    df = spark.createDataFrame([(1,)] * 7 + [(2,)] * 2 + [(None,)] * 3, "k int")
    tagged = tag_rows(df, [("neg", F.col("k") < 0)], copy_chunk=3)
    got = sorted((r.k, r.status) for r in tagged.collect() if r.k is not None)
    assert got == [(1, "duplicate")] * 6 + [(1, "ok")] + [(2, "duplicate"), (2, "ok")]
    assert sorted(r.status for r in tagged.collect() if r.k is None) == ["duplicate", "duplicate", "ok"]


def test_weather(spark):
    df = spark.createDataFrame(READINGS, "station_id string, date int, measure_type string, temperature float")
    assert rows(weather.station_extreme_report(df, "f", "MIN")) == [
        ("S1", 4.1, "S1 Min temperature: 4.10 F"), ("S2", 32.0, "S2 Min temperature: 32.00 F")]
    assert rows(weather.station_min_temps(df)) == [("S1", -15.5, 4.1, 1), ("S2", 0.0, 32.0, 2)]
    assert rows(weather.station_max_temps(df)) == [("S1", 1.2, 34.16, 1)]
    with pytest.raises(ValueError):
        weather.station_extreme_report(df, "K", "MIN")
    with pytest.raises(ValueError):
        weather.station_extreme_report(df, "C", "avg")


def test_spending(spark):
    df = spark.createDataFrame(PURCHASES, "customer_id string, item_id long, price double")
    assert sorted(rows(spending.customer_spend(df)), key=str) == sorted(
        [("1", 30.5), ("2", 30.5), ("07", 1.0), ("7", 2.5), (" 7 ", None), ("N/A", 4.0), ("", -1.0)], key=str)
    assert rows(spending.top_customer_spend(df)) == [(1, 30.5, 1), (2, 30.5, 2), (7, 3.5, 3), (None, 3.0, 4)]
    parsed = spending.parse_purchase_lines(spending.purchase_lines(df))
    assert sorted(rows(parsed), key=str) == sorted(PURCHASES, key=str)
    bad = spark.createDataFrame([("1,2",), ("1,x,3.0",)], "value string")
    with pytest.raises(Exception):
        spending.parse_purchase_lines(bad).collect()
    assert rows(spending.parse_purchase_lines(bad, strict=False)) == [("1", 2, None), ("1", None, 3.0)]


def test_words(spark):
    df = spark.createDataFrame(LINES, "book_id long, line_no int, value string")
    assert rows(text.top_words(df, "split", n=3)) == [("the", 3, 1), ("", 2, 2), ("42", 1, 3)]
    assert [r[0] for r in rows(text.top_words(df, "ascii"))] == [
        "the", "42", "a_b", "caf", "cat", "don", "end", "hat", "t"]
    assert rows(text.splitter_diff(df)) == [("left_only", "", 2)]


def test_conform_failures(spark):
    from corvid.schemas import PEOPLE as SCHEMA
    from corvid.schemas import conform
    missing = spark.createDataFrame([(1, "a", 3)], "ID long, Name string, age int")
    with pytest.raises(ValueError, match="friends"):
        conform(missing, SCHEMA)
    text_age = spark.createDataFrame([(1, "a", "x", 1)], "id long, name string, age string, friends int")
    with pytest.raises(Exception, match="age"):
        conform(text_age, SCHEMA).collect()
    extra = spark.createDataFrame([(1, "a", "3", 1, True)], "ID int, NAME string, Age string, friends long, flag boolean")
    out = conform(extra, SCHEMA)
    assert out.columns == ["id", "name", "age", "friends", "flag"]
    assert rows(out) == [(1, "a", 3, 1, True)]
