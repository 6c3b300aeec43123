"""Rating jobs over a data folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.time import epoch_to_ntz
from corvid.jobs.common import table, titles
from corvid.operators.upsert import LatestRowTable
from corvid.operators.validation import read_split, write_split
from corvid.plans import catalog as catalog_plan
from corvid.plans import ratings as plan
from corvid.session import fresh_dir
from pyspark.sql import types as T

LATEST_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("movie_id", T.LongType()),
    T.StructField("timestamp", T.LongType()), T.StructField("rating", T.IntegerType())])


def movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles(spark, data_dir)


def movie_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines per status: kept, skipped as too short, rejected for a bad id."""
    return catalog_plan.catalog_report(catalog_plan.parse_catalog(table(spark, data_dir, "movie_catalog")))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.rating_histogram(table(spark, data_dir, "ratings"))


def popular_movies(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    return plan.popular_movies(table(spark, data_dir, "ratings"), n)


def rated_movies_with_titles(spark: SparkSession, data_dir: str, n: int | None = None,
                             on_missing: str = "null") -> DataFrame:
    """Rated movies with titles over a data folder.

    Rating feeds routinely name movies the catalogue lacks, so this job keeps them with a null
    title; pass ``on_missing="error"`` to fail on them instead.
    """
    return plan.rated_movies_with_titles(table(spark, data_dir, "ratings"), titles(spark, data_dir),
                                         n, on_missing)


def top_rated_movies_min_count(spark: SparkSession, data_dir: str, min_count: int = 100,
                               n: int | None = None) -> DataFrame:
    return plan.top_rated_movies_min_count(table(spark, data_dir, "ratings"), titles(spark, data_dir),
                                           min_count, n)


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.user_rating_profile(table(spark, data_dir, "ratings"))


def movie_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.movie_monthly_ratings(table(spark, data_dir, "ratings"))


def distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.distinct_ratings(table(spark, data_dir, "ratings"))


def group_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.group_by_key(table(spark, data_dir, "ratings"))


def keys_values(spark: SparkSession, data_dir: str, mode: str = "keys") -> DataFrame:
    return plan.keys_values(table(spark, data_dir, "ratings"), mode)


def udf_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.apply_user_function(table(spark, data_dir, "ratings"))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.approx_distinct_raters(table(spark, data_dir, "ratings"))


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.rating_history(table(spark, data_dir, "ratings"))


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.user_cohort_retention(table(spark, data_dir, "ratings"))


def genre_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.genre_yearly_trends(table(spark, data_dir, "ratings"),
                                    catalog_plan.movie_genres(table(spark, data_dir, "movie_catalog")))


def ratings_with_titles(spark: SparkSession, data_dir: str, on_missing: str = "null") -> DataFrame:
    """Every rating with its title by a user function; pass ``on_missing="error"`` to fail on movies without one."""
    return plan.ratings_with_titles(table(spark, data_dir, "ratings"), titles(spark, data_dir), on_missing)


def ratings_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag every rating row, write ``ok`` rows to ``clean`` and the rest to ``quarantine``.

    Row counts per status are written to ``counts``. Returns the written rows read back, with
    their status.
    """
    out = out_dir or fresh_dir(spark, "ratings-quarantine")
    tagged = plan.quarantine_ratings(table(spark, data_dir, "ratings"), titles(spark, data_dir))
    write_split(spark, tagged, f"{out}/clean", f"{out}/quarantine", f"{out}/counts")
    return read_split(spark, tagged.schema, f"{out}/clean", f"{out}/quarantine")


def latest_ratings_table(spark: SparkSession, path: str) -> LatestRowTable:
    return LatestRowTable(spark, path, plan.KEYS, ["timestamp", "rating"], LATEST_SCHEMA,
                          low_bits={"rating": 3})


def merge_rating_batch(store: LatestRowTable, batch: DataFrame, batch_id: str) -> None:
    """Merge the valid rows of one batch of rating events into the stored table."""
    rows = batch.filter(plan.is_valid()).select(*LATEST_SCHEMA.fieldNames())
    store.merge(rows, batch_id)


def current_ratings_view(store: LatestRowTable) -> DataFrame:
    return store.read().select("user_id", "movie_id", "rating",
                               epoch_to_ntz(F.col("timestamp")).alias("updated_at"))


def latest_ratings_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                          batches: int = 1, delivery: str | None = None) -> DataFrame:
    """Merge the ratings, cut into ``batches`` hash slices, into a stored latest-rating table.

    A named ``delivery`` that is merged again replaces itself; without a name each call is a new one.
    """
    delivery = delivery or uuid.uuid4().hex
    store = latest_ratings_table(spark, table_dir or fresh_dir(spark, "latest-ratings"))
    ratings = table(spark, data_dir, "ratings")
    for i in range(batches):
        part = ratings if batches == 1 else ratings.filter(
            F.pmod(F.xxhash64(*ratings.columns), F.lit(batches)) == i)
        merge_rating_batch(store, part, f"{delivery}-{i}-of-{batches}")
    return current_ratings_view(store)
