"""Word statistics over lines of text.

Three tokenizers are available (see ``corvid.functions.text``). Token arrays are exploded and
counted with a map-side partial aggregate, so a word common in every partition crosses the
shuffle once per partition, not once per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.text import TOKENIZERS
from corvid.operators.ranking import ranked, top_rows_by
from corvid.operators.sets import result_diff
from corvid.operators.sketches import frequent_items
from corvid.session import checkpoint_root


def tokens(lines: DataFrame, tokenizer: str = "ascii", value: str = "value",
           keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence (column ``word``), with the ``keep`` columns alongside."""
    split = TOKENIZERS[tokenizer]
    return lines.select(*keep, F.explode(split(F.col(value))).alias("word"))


def word_counts(lines: DataFrame, tokenizer: str = "ascii", value: str = "value") -> DataFrame:
    """``(word, count)`` over all lines, repeated lines counted again."""
    return tokens(lines, tokenizer, value).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(lines: DataFrame, tokenizer: str = "ascii", n: int | None = None,
              value: str = "value") -> DataFrame:
    """Word counts ranked by count descending, then word ascending by code point."""
    return ranked(word_counts(lines, tokenizer, value), [F.desc("count"), F.asc("word")], n)


def line_count(lines: DataFrame) -> DataFrame:
    """Number of lines, blank and repeated ones included."""
    return lines.agg(F.count(F.lit(1)).alias("line_count"))


def word_counts_by_book(lines: DataFrame, book: str = "book_id", value: str = "value") -> DataFrame:
    """Per book and word: occurrences and share of the book's tokens."""
    counts = (tokens(lines, "ascii", value, keep=(book,)).groupBy(book, "word")
              .agg(F.count(F.lit(1)).alias("count")))
    total = F.sum("count").over(Window.partitionBy(book))
    return counts.withColumn("share", F.col("count") / total)


def book_keywords(lines: DataFrame, n: int = 20, book: str = "book_id", value: str = "value") -> DataFrame:
    """Per book, the first ``n`` words by occurrences times rarity among the books.

    The score is ``count * ln((N + 1) / (n_books + 1))`` to 6 places, for ``N`` books with words.
    """
    checkpoint_root(lines.sparkSession)
    counts = (tokens(lines, "ascii", value, keep=(book,)).groupBy(book, "word")
              .agg(F.count(F.lit(1)).alias("count")).checkpoint())
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_books"))
    total = counts.agg(F.count_distinct(book)).first()[0]
    score = F.round(F.col("count") * F.log((F.lit(total) + 1) / (F.col("n_books") + 1)), 6)
    return top_rows_by(counts.join(spread, "word").select(book, "word", "count", "n_books", score.alias("score")),
                       [book], [F.desc("score"), F.asc("word")], n)


def splitter_diff(lines: DataFrame, value: str = "value") -> DataFrame:
    """Rows on which the raw splitter's and the ASCII tokenizer's word counts disagree."""
    return result_diff(word_counts(lines, "split", value), word_counts(lines, "ascii", value))


def heavy_hitter_words(lines: DataFrame, share: float = 0.001, value: str = "value") -> DataFrame:
    """Words making up at least ``share`` of all ASCII word tokens, with their counts."""
    return (frequent_items(tokens(lines, "ascii", value), "word", share)
            .withColumnRenamed("count", "approx_count"))


_ASCII_TOKENS = """
WITH t AS (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS w FROM book_lines)
"""

TOP_WORDS_SQL = _ASCII_TOKENS + """
SELECT lower(w) AS word, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, lower(w)) AS rank
FROM t GROUP BY lower(w)
"""

BOOK_KEYWORDS_SQL = """
WITH t AS (SELECT book_id, lower(unnest(regexp_extract_all(value, '[A-Za-z0-9_]+'))) AS word FROM book_lines),
c AS (SELECT book_id, word, count(*) AS count FROM t GROUP BY ALL),
b AS (SELECT word, count(*) AS n_books FROM c GROUP BY word),
s AS (SELECT book_id, word, count, n_books, round(count * ln(((SELECT count(DISTINCT book_id) FROM t) + 1) / (n_books + 1)), 6) AS score FROM c JOIN b USING (word))
SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY score DESC, word) AS rank FROM s QUALIFY rank <= 20
"""

LINE_COUNT_SQL = "SELECT count(*) AS line_count FROM book_lines"

WORD_COUNTS_BY_BOOK_SQL = """
WITH t AS (SELECT book_id, lower(unnest(regexp_extract_all(value, '[A-Za-z0-9_]+'))) AS word
           FROM book_lines),
c AS (SELECT book_id, word, count(*) AS count FROM t GROUP BY ALL)
SELECT book_id, word, count, count / sum(count) OVER (PARTITION BY book_id) AS share FROM c
"""

# Java-style split on runs of non-word characters: interior empty pieces cannot occur, a
# leading empty piece is kept when the line is empty or holds a word character.
TOP_WORDS_RAW_SQL = """
WITH pieces AS (
  SELECT value, string_split_regex(value, '[^A-Za-z0-9_]+') AS p FROM book_lines),
t AS (
  SELECT lower(unnest(list_filter(p, lambda x, i: x <> '' OR
         (i = 1 AND (value = '' OR regexp_matches(value, '[A-Za-z0-9_]')))))) AS word
  FROM pieces)
SELECT word, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, word) AS rank
FROM t GROUP BY word
"""

RESULT_DIFF_SQL = """
WITH t AS (
  SELECT lower(unnest(list_filter(string_split_regex(value, '[^A-Za-z0-9_]+'), lambda x, i: x = '' AND
         i = 1 AND (value = '' OR regexp_matches(value, '[A-Za-z0-9_]'))))) AS word FROM book_lines)
SELECT 'left_only' AS side, word, count(*) AS count FROM t GROUP BY word
"""

APPROX_HEAVY_HITTER_WORDS_SQL = _ASCII_TOKENS + """
, c AS (SELECT lower(w) AS word, count(*) AS approx_count FROM t GROUP BY 1)
SELECT word, approx_count FROM c WHERE approx_count >= 0.001 * (SELECT sum(approx_count) FROM c)
"""

BOOK_VALUES_SQL = "SELECT regexp_replace(value, '\\r$', '') AS value FROM book_lines"
