"""Text jobs over a data folder (the ``book_lines`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.jobs.common import table
from corvid.plans import roundtrips
from corvid.plans import text as plan
from corvid.session import fresh_dir


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.line_count(table(spark, data_dir, "book_lines"))


def top_words_raw(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    return plan.top_words(table(spark, data_dir, "book_lines"), "split", n)


def top_words(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    return plan.top_words(table(spark, data_dir, "book_lines"), "ascii", n)


def top_words_unicode(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    return plan.top_words(table(spark, data_dir, "book_lines"), "unicode", n)


def word_counts_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.word_counts_by_book(table(spark, data_dir, "book_lines"))


def result_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.splitter_diff(table(spark, data_dir, "book_lines"))


def approx_heavy_hitter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.heavy_hitter_words(table(spark, data_dir, "book_lines"))


def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return roundtrips.text_files_by_book(spark, table(spark, data_dir, "book_lines"),
                                         fresh_dir(spark, "books-text"))


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.book_keywords(table(spark, data_dir, "book_lines"))
