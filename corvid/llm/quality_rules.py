"""Quality rules: word statistics and a hashed n-gram likelihood ratio for every document.

The n-grams are all runs of three characters within words, and whole words that are shorter, hashed
into a fixed number of buckets. They are frequent enough to learn from any corpus, and junk shows in
them as glued signs, capitals or table bars, wherever in a word it stands. Two multinomials over the
buckets, one of the trusted texts and one of the whole corpus, give every bucket a log-likelihood
ratio; a text's score is the mean over its n-grams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.words import WORD, let, whole_text, words_of
from corvid.session import checkpoint_root
from corvid.tables import read_table

BUCKETS = 16384
#: Captures the n-gram that starts at a character and moves on by that character.
GRAM = rf"(?=({WORD[:-1]}{{3}}|(?<!{WORD[:-1]}){WORD[:-1]}{{1,2}}(?!{WORD[:-1]}))){WORD[:-1]}"
#: Weight of the corpus in the trusted shares, in n-grams.
SMOOTHING = 16384
#: Ids of trusted texts that are sent to every task.
MOST_TRUSTED = 1_000_000
SYMBOL = r"[#*$%&|<>]"
#: A text is rejected when its mean log-likelihood ratio lies below this: between texts known to be
#: good, which reach -0.11 or more, and texts full of signs, which stay below -0.49.
MIN_RATIO = -0.42
MIN_WORDS = 50
#: Rejected when more than this percentage of the words lie in repeated three-word windows.
MAX_REPEATED_PERCENT = 50


def grams_of(text: Column) -> Column:
    """Array of the n-grams of a text, in order."""
    return F.regexp_extract_all(text, F.lit(GRAM), F.lit(1))


def bucket_of(gram: Column) -> Column:
    return F.pmod(F.xxhash64(gram), F.lit(BUCKETS)).cast("int")


def _at_most(ids: DataFrame, most: int) -> DataFrame:
    """About ``most`` of the distinct ids, picked by a hash, or all if there are no more."""
    n = ids.count()
    return ids if n <= most else ids.filter(F.pmod(F.xxhash64(*ids.columns), F.lit(n)) < most)


def bucket_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row, one column: for each bucket the log of its trusted share over its corpus share.

    ``trusted`` has the ids of the trusted texts in its first column; about ``MOST_TRUSTED`` of them are
    used. Words are counted first and n-grams only taken from distinct ones. The trusted counts are
    smoothed towards the corpus, so where little or nothing is trusted the ratios are near or at 0.
    """
    ids = _at_most(trusted.select(F.col(trusted.columns[0]).alias("trusted_id")).distinct(), MOST_TRUSTED)
    marked = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).join(
        F.broadcast(ids), F.col("id") == F.col("trusted_id"), "left")
    words = marked.select(F.col("trusted_id").isNotNull().cast("long").alias("t"), F.explode(words_of(F.col("text"))).alias("word"))
    counts = (words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("t").alias("t"))
              .select(F.explode(F.transform(grams_of(F.col("word")), bucket_of)).alias("bucket"), "n", "t")
              .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("t").alias("t")))
    every = docs.sparkSession.range(BUCKETS).join(counts, F.col("id") == F.col("bucket"), "left").select(
        "id", (F.coalesce("n", F.lit(0)) + 1).alias("n"), F.coalesce("t", F.lit(0)).alias("t"))
    whole = every.agg(F.sort_array(F.collect_list(F.struct("id", "n", "t"))).alias("rows"), F.sum("n").alias("all_n"), F.sum("t").alias("all_t"))

    def ratio(row: Column) -> Column:
        share = row.n / F.col("all_n")
        return F.log((row.t + SMOOTHING * share) / (F.col("all_t") + SMOOTHING) / share).cast("float")

    return whole.select(F.transform("rows", ratio).alias("ratios"))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in three-word windows found at least twice in the text."""
    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - 3), lambda i: F.struct(
            F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2)).alias("h"), i.alias("at")))

    def repeats(s: Column) -> Column:
        again = F.filter(s, lambda x, i: F.coalesce(F.get(s, i + 1).h == x.h, F.lit(False))
                         | (F.when(i > 0, F.get(s, i - 1).h == x.h).otherwise(False)))
        return F.sort_array(F.transform(again, lambda x: x["at"]))

    def covered(p: Column) -> Column:
        return F.aggregate(F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
                           F.lit(0), lambda a, b: a + b)

    return F.when(F.size(words) < 4, 0).otherwise(let(
        F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(let(F.sort_array(windows(h)), repeats), covered)))


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.xxhash64(x))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def measures(text: Column, ratios: Column) -> Column:
    """Struct of the statistics and the mean ratio of one text."""
    def of(words: Column) -> Column:
        mean = let(grams_of(text), lambda grams: F.aggregate(grams, F.lit(0.0), lambda a, g: a + F.get(ratios, bucket_of(g))) / F.greatest(F.size(grams), F.lit(1)))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0), lambda a, w: a + F.length(w)).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            repeated_lines(text).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            mean.alias("ratio"))

    return let(words_of(text), of)


def with_verdict(m: Column, min_ratio: float) -> Column:
    """The measures ``m`` with ``base_failed`` and ``kept``."""
    failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio")
    return F.struct(*(m[f].alias(f) for f in fields), failed.alias("base_failed"), (~failed & (m.ratio >= min_ratio)).alias("kept"))


def judged(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           min_ratio: float = MIN_RATIO) -> DataFrame:
    """``(doc, rules)``: each whole row with its measures, ``base_failed`` and ``kept``.

    A null text has no words. Texts of under 50 words and texts mostly made of repeated windows
    fail; any other text is kept when its mean ratio reaches ``min_ratio``. Column names of
    ``docs`` do not matter beyond the two given, since the row travels as one value.
    """
    checkpoint_root(docs.sparkSession)
    model = bucket_ratios(docs, trusted, id_col, text_col).checkpoint()
    rows = docs.select(F.struct("*").alias("doc"), whole_text(text_col).alias("text"), model.scalar().alias("ratios"))
    return rows.select("doc", let(measures(F.col("text"), F.col("ratios")), lambda m: with_verdict(m, min_ratio)).alias("rules"))


def passing(docs: DataFrame, trusted: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the rules keep, columns unchanged."""
    return judged(docs, trusted, **options).filter("rules.kept").select("doc.*")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that reviewers marked as good."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics, likelihood ratio and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judged(docs, trusted_ids(spark, data_dir)).select("doc.doc_id", "rules.*")
