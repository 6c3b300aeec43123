"""Spelling variants: frequent words that differ by one letter, and the usual form of each.

Two words are near when one inserted, deleted or replaced character turns one into the other. One
half of a word is then free of the edit, so the words are filed in tries by length and first half,
read from the left and, once more, from the right. The tries are one distributed table of edges
``(node, label, child)``, with chains of single children drawn together into one label. A frontier
of states ``(text, skip, position, node, edits)`` is joined with that table level by level: a state
follows an edge that matches, or spends its one edit inside it. States that arrive at a leaf with one
edit are pairs of near words. A word enters the tries of its own length, looking for a replaced
character, and those one shorter, looking for a deleted one; that finds every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.session import checkpoint_root

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
#: A near word is a word's usual form only when it is at least this many times as frequent.
FORM_FACTOR = 10
EDGE = "node string, label string, child string, is_leaf boolean"
BATCH = 20_000


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """``(doc_id, word)`` for every run of at least ``min_length`` letters, A to Z in lower case.

    A null text has no runs.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word")).select(
        "doc_id", F.translate("word", ascii_uppercase, ascii_lowercase).alias("word"))


def _trie(side: str, length: Column, text: Column) -> Column:
    """Name of the trie for words of ``length`` that begin with the first half of ``text``."""
    return F.concat(F.lit(side), length.cast("string"), F.lit(":"), F.substring(text, F.lit(1), F.floor(length / 2).cast("int")))


def _both_ways(words: DataFrame, row) -> DataFrame:
    return words.select(*row("l", F.col("word"))).union(words.select(*row("r", F.reverse("word"))))


def trie_edges(words: DataFrame) -> DataFrame:
    """Edges of the tries of all ``word`` values, which are distinct.

    The name of a node is that of its trie and the characters up to it, so names meet exactly.
    Words come sorted, and only the one before is remembered: where two neighbours part, a node lies.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        trie, last, forks = None, "", [0]

        def close(depth: int) -> None:
            """Add the edges of ``last`` that no later word can share, down to ``depth``."""
            at = len(last)
            while forks[-1] > depth:
                out.append((trie + last[:forks[-1]], last[forks[-1]:at], trie + last[:at], at == len(last)))
                at = forks.pop()
            if forks[-1] < depth:
                forks.append(depth)
            out.append((trie + last[:depth], last[depth:at], trie + last[:at], at == len(last)))

        def taken() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.string(), pa.string(), pa.bool_()))]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, names=["node", "label", "child", "is_leaf"])

        for batch in batches:
            for name, rest in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if trie is not None:
                    close(len(commonprefix((last, rest))) if name == trie else 0)
                if name != trie:
                    trie, forks[:] = name, [0]
                last = rest
                if len(out) >= BATCH:
                    yield taken()
        if trie is not None:
            close(0)
        if out:
            yield taken()

    def member(side: str, text: Column) -> tuple[Column, Column]:
        size = F.length(text)
        return _trie(side, size, text).alias("trie"), F.substring(text, F.floor(size / 2).cast("int") + 1, size).alias("rest")

    return (_both_ways(words, member).repartition("trie").sortWithinPartitions("trie", "rest").mapInArrow(build, EDGE))


def near_words(words: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``(word, near)`` for every ordered pair of near words among the distinct ``word`` values.

    Words shorter than ``min_length`` are expected to be gone. The number of joins is that of the
    nodes on the longest path which more than one word shares, not the length of the longest word.
    """
    spark = words.sparkSession
    checkpoint_root(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Dealt and sorted once; every level's join takes the edges as they lie.
    edges = trie_edges(words).repartition(tasks, "node").sortWithinPartitions("node").checkpoint()

    def start(skip: int):
        def row(side: str, text: Column) -> tuple[Column, ...]:
            size = F.length(text) - skip
            return (text.alias("text"), F.lit(skip).alias("skip"), F.floor(size / 2).cast("int").alias("position"),
                    _trie(side, size, text).alias("node"), F.lit(0).alias("edits"))
        return row

    frontier = _both_ways(words, start(0)).union(_both_ways(words.filter(F.length("word") > min_length), start(1)))
    size, skip, edits = F.length("label"), F.col("skip"), F.col("edits")
    part = F.substring(F.col("text"), F.col("position") + 1, size)
    matches = part == F.col("label")
    # Of two words with one character replaced, only the one with the smaller character looks for the other.
    replaced = (skip == 0) & (part < F.col("label")) & (F.levenshtein(part, F.col("label"), 1) == 1)
    longer = F.substring(F.col("text"), F.col("position") + 1, size + 1)
    deleted = (skip == 1) & (F.levenshtein(longer, F.col("label"), 1) == 1)
    met = []
    while True:
        followed = frontier.join(edges, "node").filter(matches | (edits == 0) & (replaced | deleted))
        reached = followed.select(
            "text", "skip", (F.col("position") + size + F.when(matches, 0).otherwise(skip)).alias("position"),
            F.col("child").alias("node"), F.when(matches, edits).otherwise(1).alias("edits"), "is_leaf").filter(
            # A word that meets itself is done; one that has a last character left over has met a near word.
            ~F.col("is_leaf") | (F.col("edits") + skip > 0)).checkpoint()
        met.append(reached.filter("is_leaf").select("text", "node"))
        frontier = reached.filter("not is_leaf").drop("is_leaf")
        if frontier.isEmpty():
            break
    ends = met[0]
    for more in met[1:]:
        ends = ends.union(more)
    found = F.substring_index("node", ":", -1)
    from_left = F.col("node").startswith("l")
    pairs = ends.select(F.when(from_left, F.col("text")).otherwise(F.reverse("text")).alias("word"),
                        F.when(from_left, found).otherwise(F.reverse(found)).alias("near")).distinct()
    return pairs.union(pairs.select("near", "word"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``(word, form)``: where the forms lead in the end.

    Each round doubles the steps taken. Forms must not run in circles.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                           F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = jumped.drop("moved")
        if jumped.filter("moved").isEmpty():
            return roots


def spelling_forms(occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                   form_factor: int = FORM_FACTOR) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every frequent enough value of ``word``.

    ``n`` counts the word's rows and ``n_near`` its near words. ``form`` is the most frequent near
    word (on a tie the first in order of characters), if it is ``form_factor`` times as frequent as
    the word, else null; ``root`` is where following the forms ends, the word itself without one.
    Null words are left out, and an empty table gives an empty result.
    """
    checkpoint_root(occurrences.sparkSession)
    words = (occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
             .filter((F.col("n") >= min_count) & (F.length("word") >= min_length)).checkpoint())
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = (near_words(words.select("word"), min_length).join(counts, "near").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")))
    usual = -F.col("best.minus_n") >= form_factor * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.minus_n")).alias("form_n")).checkpoint()
    return (formed.join(last_forms(formed.filter("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
