"""Tokenizers for word statistics.

Three word definitions are offered:

- ``ascii_words``: maximal runs of ASCII letters, digits and underscore (``café`` gives
  ``caf``; ``don't`` gives ``don`` and ``t``), lower-cased.
- ``split_tokens``: the behaviour of splitting a line on runs of non-word characters the way
  Java's ``String.split`` does: an empty line gives one empty token, a leading separator gives
  an empty first token, trailing separators give none, and a line of separators only gives none.
- ``unicode_words``: maximal runs of Unicode letters, marks, decimal digits and underscore,
  lower-cased by full Unicode rules, for text that is not English.

Tokens are extracted before lower-casing, since lower-casing some non-ASCII letters yields
ASCII ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WORD = r"[A-Za-z0-9_]+"
ASCII_SEPARATOR = r"\W+"
UNICODE_WORD = r"[\p{L}\p{M}\p{Nd}_]+"


def ascii_words(value: Column) -> Column:
    """Array of lower-cased ASCII word tokens of ``value``; never holds an empty token."""
    return F.transform(F.regexp_extract_all(value, F.lit(ASCII_WORD), 0), F.lower)


def split_tokens(value: Column) -> Column:
    """Array of lower-cased tokens from splitting ``value`` on runs of non-word characters.

    Spark's ``split`` keeps trailing empty strings, while the splitter this reproduces drops
    them, so empty pieces are kept only at position 0, and there only when the line is empty
    or holds at least one word character.
    """
    pieces = F.split(value, ASCII_SEPARATOR, -1)
    kept = F.filter(pieces, lambda t, i: (t != F.lit("")) | (
        (i == 0) & ((value == F.lit("")) | value.rlike(r"\w"))))
    return F.transform(kept, F.lower)


def unicode_words(value: Column) -> Column:
    """Array of Unicode word tokens of ``value``, lower-cased by full Unicode rules."""
    return F.transform(F.regexp_extract_all(value, F.lit(UNICODE_WORD), 0), F.lower)


TOKENIZERS = {
    "ascii": ascii_words,
    "split": split_tokens,
    "unicode": unicode_words,
}
