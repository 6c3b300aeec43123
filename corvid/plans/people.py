"""People analyses: averages of friends per age, age filters and histograms, sampling.

Averages of friends per age come in four roundings: integer division of sum by count,
a truncating SQL cast of the mean, the exact mean, and the mean rounded half away from zero.
Null ages form their own group and null friend counts are left out of the mean.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.functions.numeric import ratio_half_away, trunc_div, unit_hash
from corvid.operators.ranking import ranked
from corvid.operators.udfs import row_predicate
from corvid.schemas import PEOPLE, conform

def _rank_by(df: DataFrame, measure: str) -> DataFrame:
    return ranked(df, [F.desc_nulls_last(measure), F.asc_nulls_last("age")])


def _sums(people: DataFrame) -> DataFrame:
    return people.groupBy("age").agg(F.sum("friends").alias("_sum"), F.count("friends").alias("_n"))


def avg_friends_int_div(people: DataFrame) -> DataFrame:
    """Sum of friends divided by their count per age, truncated toward zero."""
    out = _sums(people).select("age", trunc_div(F.col("_sum"), F.col("_n")).alias("avg"))
    return _rank_by(out, "avg")


AVG_FRIENDS_SQL_TEXT = """
SELECT age, CAST(avg(friends) AS INT) AS avg FROM {view} GROUP BY age
"""


def avg_friends_sql_cast(people: DataFrame) -> DataFrame:
    """Mean friends per age cast to an integer, as a SQL query over a registered view."""
    view = f"people_{uuid.uuid4().hex[:8]}"
    people.createOrReplaceTempView(view)
    out = people.sparkSession.sql(AVG_FRIENDS_SQL_TEXT.format(view=view))
    return _rank_by(out, "avg")


def avg_friends_exact(people: DataFrame) -> DataFrame:
    out = people.groupBy("age").agg(F.avg("friends").alias("avg_friends"))
    return _rank_by(out, "avg_friends")


def avg_friends_rounded(people: DataFrame) -> DataFrame:
    """Exact mean rounded half away from zero to a whole number (2.5 gives 3.0)."""
    out = _sums(people).select("age", ratio_half_away(F.col("_sum"), F.col("_n"), 0)
                               .alias("friends_avg"))
    return _rank_by(out, "friends_avg")


def teenagers_sql(people: DataFrame, low: int = 13, high: int = 19) -> DataFrame:
    """People aged ``low`` to ``high`` inclusive, as SQL text over a registered view."""
    typed = conform(people, PEOPLE)
    view = f"people_{uuid.uuid4().hex[:8]}"
    typed.createOrReplaceTempView(view)
    return typed.sparkSession.sql(
        f"SELECT id, name, age, friends FROM {view} WHERE age >= {int(low)} AND age <= {int(high)}")


def is_teenager(id_: int, name: str | None, age: int | None, friends: int | None) -> bool:
    """Example row predicate over a person record."""
    return age is not None and 13 <= age <= 19


def teenagers_udf(people: DataFrame, predicate: Callable[..., bool] = is_teenager) -> DataFrame:
    """The same filter with a user function over each row's fields (nulls passed as None)."""
    typed = conform(people, PEOPLE)
    return typed.filter(row_predicate(predicate, "id", "name", "age", "friends"))


def age_histogram(people: DataFrame) -> DataFrame:
    counts = people.groupBy("age").agg(F.count(F.lit(1)).alias("count"))
    return ranked(counts, [F.desc("count"), F.asc_nulls_last("age")])


def people_over(people: DataFrame, min_age: int = 18) -> DataFrame:
    return people.filter(F.col("age") > F.lit(int(min_age)))


def age_in_ten_years(people: DataFrame) -> DataFrame:
    return people.select("id", "name", (F.col("age") + F.lit(10)).alias("age_plus_10"))


def squares(people: DataFrame) -> DataFrame:
    """Square of each person's friends count, as a 64-bit integer."""
    f = F.col("friends").cast("long")
    return people.select("id", "friends", (f * f).alias("square"))


def sample_people(people: DataFrame, fraction: float = 0.1) -> DataFrame:
    """People whose id hashes below ``fraction``: the same ids on every run."""
    return people.filter(unit_hash(F.col("id").cast("string")) < F.lit(float(fraction)))


_AVG = """
WITH s AS (SELECT age, sum(friends) AS s, count(friends) AS c FROM people GROUP BY age)
SELECT age, {expr} AS {name},
       row_number() OVER (ORDER BY {expr} DESC NULLS LAST, age NULLS LAST) AS rank
FROM s
"""

AVG_FRIENDS_INT_DIV_SQL = _AVG.format(
    expr="(CASE WHEN c = 0 THEN NULL ELSE trunc(s::DOUBLE / c) END)::BIGINT", name="avg")
AVG_FRIENDS_SQL_CAST_SQL = _AVG.format(
    expr="(CASE WHEN c = 0 THEN NULL ELSE trunc(s::DOUBLE / c) END)::INTEGER", name="avg")
AVG_FRIENDS_EXACT_SQL = _AVG.format(
    expr="(CASE WHEN c = 0 THEN NULL ELSE s::DOUBLE / c END)", name="avg_friends")
AVG_FRIENDS_ROUNDED_SQL = _AVG.format(
    expr="(CASE WHEN c = 0 THEN NULL ELSE sign(s) * floor((2 * abs(s) + c) / (2 * c)) END)::DOUBLE",
    name="friends_avg")

TEENAGERS_SQL = "SELECT id, name, age, friends FROM people WHERE age BETWEEN 13 AND 19"

AGE_HISTOGRAM_SQL = """
SELECT age, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, age NULLS LAST) AS rank
FROM people GROUP BY age
"""

PEOPLE_OVER_18_SQL = "SELECT id, name, age, friends FROM people WHERE age > 18"

PEOPLE_AGE_IN_TEN_YEARS_SQL = "SELECT id, name, age + 10 AS age_plus_10 FROM people"

SQUARES_SQL = "SELECT id, friends, friends::BIGINT * friends::BIGINT AS square FROM people"

SAMPLE_ROWS_SQL = """
SELECT id, name, age, friends FROM people
WHERE ('0x' || substr(md5(id::VARCHAR), 1, 8))::UBIGINT::DOUBLE / 4294967296.0 < 0.1
"""

PEOPLE_AS_IS_SQL = "SELECT id, name, age, friends FROM people"
