"""Rating analyses: histograms, rankings, per-user and per-month summaries, validation.

Ratings are events ``(user_id, movie_id, rating, timestamp)``. A valid rating is 1 to 5 with a
timestamp; where one current rating per (user, movie) is needed, the latest valid row wins and
a tie on time keeps the higher rating.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.numeric import ratio_half_away
from corvid.functions.time import epoch_to_ntz, utc_month
from corvid.operators.dedup import latest_per_key
from corvid.operators.joins import broadcast_if_small, lookup
from corvid.operators.ranking import ranked
from corvid.operators.sketches import distinct_estimate
from corvid.operators.udfs import LOOKUP_UDF_MAX_ENTRIES, lookup_udf, scalar_udf
from corvid.operators.validation import tag_rows
from corvid.plans.catalog import MOVIE_GENRES_SQL, MOVIE_TITLES_SQL

KEYS = ["user_id", "movie_id"]


def is_valid(rating=None, timestamp=None):
    rating = F.col("rating") if rating is None else rating
    timestamp = F.col("timestamp") if timestamp is None else timestamp
    return rating.between(1, 5) & timestamp.isNotNull()


def in_range(rating=None):
    """A star value 1 to 5 (the timestamp is not checked)."""
    rating = F.col("rating") if rating is None else rating
    return rating.between(1, 5)


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One valid row per (user, movie): the latest, ties broken by the higher rating."""
    valid = ratings.filter(is_valid()).select(*KEYS, "timestamp", "rating")
    return latest_per_key(valid, KEYS, ["timestamp", "rating"], low_bits={"rating": 3})


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per rating value, null and out-of-range values as their own rows."""
    return (ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.asc_nulls_first("rating")))


def popular_movies(ratings: DataFrame, n: int | None = None) -> DataFrame:
    """Rating rows per movie, most rated first."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("count"))
    return ranked(counts, [F.desc("count"), F.asc("movie_id")], n)


def rated_movies_with_titles(ratings: DataFrame, titles: DataFrame, n: int | None = None,
                             on_missing: str = "error") -> DataFrame:
    """Per movie: row count, mean stored rating to 2 places (half away from zero) and title.

    Ranked by the rounded mean, highest first, with no minimum count. By default the job
    fails when a rated movie has no title; ``on_missing="null"`` keeps it with a null title.
    The title table is broadcast to every executor when its size allows.
    """
    stats = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("rating").alias("_sum"), F.count("rating").alias("_n"))
    stats = stats.select("movie_id", "count",
                         ratio_half_away(F.col("_sum"), F.col("_n"), 2).alias("rating"))
    enriched = lookup(stats, titles, "movie_id", "movie_id", on_missing)
    out = enriched.select("movie_id", "count", "rating", "movie_title")
    return ranked(out, [F.desc_nulls_last("rating"), F.asc("movie_id")], n)


def top_rated_movies_min_count(ratings: DataFrame, titles: DataFrame, min_count: int = 100,
                               n: int | None = None) -> DataFrame:
    """Movies with at least ``min_count`` users' current valid ratings, best mean first."""
    per_movie = current_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    kept = per_movie.filter(F.col("n_ratings") >= min_count)
    enriched = lookup(kept, titles, "movie_id", "movie_id", on_missing="null")
    out = enriched.select("movie_id", "n_ratings", "avg_rating", "movie_title")
    return ranked(out, [F.desc("avg_rating"), F.desc("n_ratings"), F.asc("movie_id")], n)


def user_rating_profile(ratings: DataFrame) -> DataFrame:
    """Per user: all rows, valid rows, distinct validly rated movies, mean, first and last time.

    The distinct-movie count is computed in two hash-aggregate steps (by user and movie, then
    by user), so a very active user never holds a set of movies in memory.
    """
    valid = in_range()
    per_pair = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(valid, 1)).alias("valid_rows"),
        F.sum(F.when(valid, F.col("rating"))).alias("valid_sum"),
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    per_user = per_pair.groupBy("user_id").agg(
        F.sum("rows").alias("n_rows"), F.sum("valid_rows").alias("n_valid"),
        F.count(F.when(F.col("valid_rows") > 0, 1)).alias("n_movies"),
        F.sum("valid_sum").alias("_sum"), F.min("first").alias("_first"),
        F.max("last").alias("_last"))
    return per_user.select(
        "user_id", F.col("n_rows").cast("long"), F.col("n_valid").cast("long"),
        F.col("n_movies").cast("long"),
        F.when(F.col("n_valid") > 0, F.col("_sum") / F.col("n_valid")).alias("avg_rating"),
        epoch_to_ntz(F.col("_first")).alias("first_ts"),
        epoch_to_ntz(F.col("_last")).alias("last_ts"))


def movie_monthly_ratings(ratings: DataFrame) -> DataFrame:
    """Per movie and UTC calendar month of the rating time: rows, valid rows, mean valid rating."""
    valid = in_range()
    return (ratings.filter(F.col("timestamp").isNotNull())
            .groupBy("movie_id", utc_month(F.col("timestamp")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(valid, 1)).alias("n_valid"),
                 F.avg(F.when(valid, F.col("rating"))).alias("avg_rating")))


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Each distinct rating row once (nulls equal to nulls)."""
    return ratings.distinct()


def group_by_key(ratings: DataFrame, key: str = "user_id", value: str = "movie_id") -> DataFrame:
    """Per key, the sorted list of all its values, repeats kept, and the list length."""
    return ratings.groupBy(key).agg(
        F.sort_array(F.collect_list(value)).alias(f"{value}s"),
        F.count(F.lit(1)).alias("n"))


def keys_values(ratings: DataFrame, mode: str = "keys", key: str = "movie_id",
                value: str = "rating") -> DataFrame:
    """The keys (or values) of a key/value view, one row per input row, duplicates kept."""
    if mode == "keys":
        return ratings.select(key)
    if mode == "values":
        return ratings.select(value)
    raise ValueError("mode must be 'keys' or 'values'")


def square(x: int) -> int:
    """Example user function: the square of a number."""
    return x * x


def apply_user_function(ratings: DataFrame, fn: Callable[[int], int] = square,
                        out: str = "rating_sq") -> DataFrame:
    """``fn`` of each non-null rating, through an Arrow-batched pandas UDF."""
    udf = scalar_udf(fn, "long")
    return ratings.select("user_id", "movie_id", "rating", udf(F.col("rating")).alias(out))


NULL_RATING = "null_rating"
OUT_OF_RANGE = "out_of_range"
NULL_TIMESTAMP = "null_timestamp"
UNKNOWN_MOVIE = "unknown_movie"


def quarantine_ratings(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Every rating row with a status: its first failed check, ``duplicate`` or ``ok``."""
    known = broadcast_if_small(titles.select(F.col("movie_id").alias("_known_id")).distinct())
    base = ratings.join(known, ratings["movie_id"] == known["_known_id"], "left").select(
        "user_id", "movie_id", "rating", "timestamp",
        F.col("_known_id").isNotNull().alias("_known"))
    checks = [
        (NULL_RATING, F.col("rating").isNull()),
        (OUT_OF_RANGE, ~F.col("rating").between(1, 5)),
        (NULL_TIMESTAMP, F.col("timestamp").isNull()),
        (UNKNOWN_MOVIE, ~F.col("_known")),
    ]
    return tag_rows(base, checks).drop("_known")


def approx_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Per movie: exact row count and an estimate of its distinct raters (2% standard error)."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        distinct_estimate(F.col("user_id")).cast("long").alias("approx_users"))


def rating_history(ratings: DataFrame) -> DataFrame:
    """Periods during which each user's rating of a movie was in force.

    Of valid ratings at the same time the highest counts. Neighbours in time with the same rating form
    one period, which ends when the next one begins; the last one is open. Rows are dealt out by user and
    movie first, so that the task that reads a large file need not hold a total for every row of it.
    """
    by_time = Window.partitionBy(*KEYS).orderBy("timestamp")
    ordered = ratings.filter(is_valid()).repartition(*KEYS).groupBy(*KEYS, "timestamp").agg(F.max("rating").alias("rating"))
    begins = ordered.withColumn("_before", F.lag("rating").over(by_time)).filter("_before is null or _before <> rating")
    return begins.select(*KEYS, "rating", epoch_to_ntz(F.col("timestamp")).alias("valid_from"),
                         epoch_to_ntz(F.lead("timestamp").over(by_time)).alias("valid_to"))


def user_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Per month in which users first rated, how many of them rate in each month from then on.

    Months without any of them are included, up to the last month in which anyone rates.
    """
    active = ratings.filter(F.col("timestamp").isNotNull()).select("user_id", utc_month(F.col("timestamp")).alias("month")).distinct()
    started = active.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    later = F.months_between("month", "cohort").cast("int")
    counts = started.groupBy("cohort", later.alias("months_later")).agg(F.count(F.lit(1)).alias("active_users"))
    # From here on there are no more rows than pairs of months.
    sizes = counts.filter("months_later = 0").select("cohort", F.col("active_users").alias("cohort_size"))
    last = counts.agg(F.max(F.add_months("cohort", F.col("months_later"))).alias("last"))
    grid = sizes.join(F.broadcast(last)).select("cohort", "cohort_size", F.explode(
        F.sequence(F.lit(0), F.months_between("last", "cohort").cast("int"))).alias("months_later"))
    users = F.coalesce("active_users", F.lit(0))
    return grid.join(counts, ["cohort", "months_later"], "left").select(
        "cohort", "months_later", "cohort_size", users.alias("active_users"), (users / F.col("cohort_size")).alias("retention"))


def genre_yearly_trends(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre and year: valid ratings of its movies, their mean, and their share of the year's ratings.

    ``genres`` has ``(movie_id, genres)``. Ratings are added up per movie first, so neither a very
    popular movie nor a movie of many genres multiplies rows.
    """
    per_movie = (ratings.filter(is_valid()).groupBy("movie_id", F.year(epoch_to_ntz(F.col("timestamp"))).alias("year"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")))
    yearly = per_movie.groupBy("year").agg(F.sum("n").alias("year_n"))
    per_genre = (per_movie.join(broadcast_if_small(genres), "movie_id").withColumn("genre", F.explode("genres"))
                 .groupBy("genre", "year").agg(F.sum("n").alias("n_ratings"), F.sum("total").alias("total")))
    return per_genre.join(yearly, "year").select("genre", "year", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("avg_rating"),
                                                 (F.col("n_ratings") / F.col("year_n")).alias("share"))


def ratings_with_titles(ratings: DataFrame, titles: DataFrame, on_missing: str = "error") -> DataFrame:
    """Every rating row with its movie's title, looked up by a user function in a shared dictionary.

    A rated movie without a title fails the job, or gives null with ``on_missing="null"``. Every worker
    holds the titles, so there may be no more than ``LOOKUP_UDF_MAX_ENTRIES``; join larger tables instead.
    """
    if on_missing not in ("error", "null"):
        raise ValueError("on_missing must be 'error' or 'null'")
    known = {r.movie_id: r.movie_title for r in titles.limit(LOOKUP_UDF_MAX_ENTRIES + 1).collect()}
    title = lookup_udf(ratings.sparkSession, known, "string", required=on_missing == "error")
    return ratings.select("user_id", "movie_id", "rating", "timestamp", title(F.col("movie_id")).alias("movie_title"))


RATING_HISTORY_SQL = """
WITH r AS (SELECT user_id, movie_id, timestamp, max(rating) AS rating FROM ratings
           WHERE rating BETWEEN 1 AND 5 AND timestamp IS NOT NULL GROUP BY ALL),
b AS (SELECT * FROM r QUALIFY rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY timestamp))
SELECT user_id, movie_id, rating, make_timestamp(timestamp * 1000000) AS valid_from,
       make_timestamp(lead(timestamp) OVER (PARTITION BY user_id, movie_id ORDER BY timestamp) * 1000000) AS valid_to
FROM b
"""

USER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('month', make_timestamp(timestamp * 1000000))::DATE AS month
           FROM ratings WHERE timestamp IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY user_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
g AS (SELECT cohort, cohort_size, unnest(range(date_diff('month', cohort, (SELECT max(month) FROM a)) + 1))::INTEGER AS months_later FROM s)
SELECT g.cohort, months_later, cohort_size, count(a.user_id) AS active_users, count(a.user_id) / any_value(cohort_size) AS retention
FROM g LEFT JOIN (a JOIN c USING (user_id)) ON c.cohort = g.cohort AND date_diff('month', g.cohort, a.month) = months_later
GROUP BY g.cohort, months_later, cohort_size
"""

GENRE_YEARLY_TRENDS_SQL = f"""
WITH genres AS ({MOVIE_GENRES_SQL}),
r AS (SELECT movie_id, rating, year(make_timestamp(timestamp * 1000000))::INTEGER AS year
      FROM ratings WHERE rating BETWEEN 1 AND 5 AND timestamp IS NOT NULL),
y AS (SELECT year, count(*) AS n FROM r GROUP BY year)
SELECT genre, year, count(*) AS n_ratings, avg(rating) AS avg_rating, count(*) / any_value(y.n) AS share
FROM r JOIN genres USING (movie_id) JOIN y USING (year) GROUP BY genre, year
"""

RATINGS_WITH_TITLES_SQL = f"""
SELECT r.*, t.movie_title FROM ratings r LEFT JOIN ({MOVIE_TITLES_SQL}) t USING (movie_id)
"""

RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS count FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST
"""

POPULAR_MOVIES_SQL = """
SELECT movie_id, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, movie_id) AS rank
FROM ratings GROUP BY movie_id
"""

RATED_MOVIES_WITH_TITLES_SQL = """
WITH titles AS ({titles}),
stats AS (
  SELECT movie_id, count(*) AS count, sum(rating) AS s, count(rating) AS c
  FROM ratings GROUP BY movie_id),
rounded AS (
  SELECT movie_id, count,
         CASE WHEN c = 0 THEN NULL
              ELSE sign(s) * floor((200 * abs(s) + c) / (2 * c)) / 100 END::DOUBLE AS rating
  FROM stats)
SELECT r.movie_id, r.count, r.rating, t.movie_title,
       row_number() OVER (ORDER BY r.rating DESC NULLS LAST, r.movie_id) AS rank
FROM rounded r LEFT JOIN titles t ON r.movie_id = t.movie_id
"""

_CURRENT_CTE = """
current_ratings AS (
  SELECT user_id, movie_id, arg_max(rating, timestamp * 10 + rating) AS rating
  FROM ratings WHERE rating BETWEEN 1 AND 5 AND timestamp IS NOT NULL
  GROUP BY user_id, movie_id)"""

TOP_RATED_MOVIES_MIN_COUNT_SQL = """
WITH titles AS ({titles}),""" + _CURRENT_CTE + """,
per_movie AS (
  SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
  FROM current_ratings GROUP BY movie_id HAVING count(*) >= 100)
SELECT p.movie_id, p.n_ratings, p.avg_rating, t.movie_title,
       row_number() OVER (ORDER BY p.avg_rating DESC, p.n_ratings DESC, p.movie_id) AS rank
FROM per_movie p LEFT JOIN titles t ON p.movie_id = t.movie_id
"""

USER_RATING_PROFILE_SQL = """
SELECT user_id, count(*) AS n_rows,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS n_valid,
       count(DISTINCT movie_id) FILTER (WHERE rating BETWEEN 1 AND 5) AS n_movies,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating,
       make_timestamp(min(timestamp) * 1000000) AS first_ts,
       make_timestamp(max(timestamp) * 1000000) AS last_ts
FROM ratings GROUP BY user_id
"""

MOVIE_MONTHLY_RATINGS_SQL = """
SELECT movie_id, date_trunc('month', make_timestamp(timestamp * 1000000))::DATE AS month,
       count(*) AS n_rows,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS n_valid,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating
FROM ratings WHERE timestamp IS NOT NULL GROUP BY ALL
"""

DISTINCT_RATINGS_SQL = "SELECT DISTINCT user_id, movie_id, rating, timestamp FROM ratings"

GROUP_BY_KEY_SQL = """
SELECT user_id, list_sort(list(movie_id)) AS movie_ids, count(*) AS n FROM ratings GROUP BY user_id
"""

KEYS_VALUES_SQL = "SELECT movie_id FROM ratings"

UDF_SCALAR_SQL = """
SELECT user_id, movie_id, rating, rating::BIGINT * rating::BIGINT AS rating_sq FROM ratings
"""

RATINGS_QUARANTINE_SQL = """
WITH titles AS ({titles}),
tagged AS (
  SELECT r.user_id, r.movie_id, r.rating, r.timestamp, t.movie_id IS NOT NULL AS known,
         row_number() OVER (PARTITION BY r.user_id, r.movie_id, r.rating, r.timestamp) AS copy_no
  FROM ratings r LEFT JOIN titles t ON r.movie_id = t.movie_id)
SELECT user_id, movie_id, rating, timestamp,
       CASE WHEN rating IS NULL THEN 'null_rating'
            WHEN rating NOT BETWEEN 1 AND 5 THEN 'out_of_range'
            WHEN timestamp IS NULL THEN 'null_timestamp'
            WHEN NOT known THEN 'unknown_movie'
            WHEN copy_no > 1 THEN 'duplicate'
            ELSE 'ok' END AS status
FROM tagged
"""

LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, arg_max(rating, timestamp * 10 + rating) AS rating,
       make_timestamp(max(timestamp) * 1000000)::TIMESTAMP AS updated_at
FROM ratings WHERE rating BETWEEN 1 AND 5 AND timestamp IS NOT NULL
GROUP BY user_id, movie_id
"""

RATED_MOVIES_WITH_TITLES_SQL = RATED_MOVIES_WITH_TITLES_SQL.format(titles=MOVIE_TITLES_SQL)
TOP_RATED_MOVIES_MIN_COUNT_SQL = TOP_RATED_MOVIES_MIN_COUNT_SQL.format(titles=MOVIE_TITLES_SQL)
RATINGS_QUARANTINE_SQL = RATINGS_QUARANTINE_SQL.format(titles=MOVIE_TITLES_SQL)

RATINGS_AS_IS_SQL = "SELECT user_id, movie_id, rating, timestamp FROM ratings"
