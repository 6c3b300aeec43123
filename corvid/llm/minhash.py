"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function serves for everything: a text's set is that of its shingle hashes, its sketch the
``k`` smallest of them. Texts with equal sets form one class, so copies cost nothing further. Similar
sets share most of their sketches. So if the values of a sketch are put in order of rarity, two similar
classes already share one of the first few, and only those make up the inverted lists. A pair that meets
in a list is estimated from the sketch of the union, and if that comes near the limit, the full sets decide.

Pairs are not formed among all members of a list. Each member meets the list's most central class first,
both in the lists of sketch values and in lists of the rarest shingles of the full sets, which joins large
groups of near copies. Only classes that are still apart after that meet in pairs, by rare shingles and
size, and so hardly ever without being similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.graph import both_directions, connected_components
from corvid.operators.joins import broadcast_if_small
from corvid.session import checkpoint_root, free_shuffles
from corvid.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: Values in a sketch. With 64, two sets of similarity 0.8 share less than 0.6 of the union's sketch once in 8,000 cases.
SKETCH_SIZE = 64
ESTIMATE_SLACK = 0.2
IDS_TO_BROADCAST = 500_000
#: Sizes of sets that differ by up to this factor share a key.
BAND = 1.02


def shingle_hashes(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles, A to Z in lower case.

    A text with fewer words than a shingle is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.int64)
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32).tolist()
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(line)]
    digest = xxhash.xxh3_64_digest
    hashes = b"".join([digest(line[a:b]) for a, b in zip(starts, ends[min(shingle_words, len(ends)) - 1:])])
    return np.unique(np.frombuffer(hashes, np.int64))


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, keep: int | None = None) -> DataFrame:
    """``(doc_id, set_id, n, hashes)``: the name and size of each row's set, and its ``keep`` smallest hashes or all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                found = [shingle_hashes(t.as_py(), shingle_words) for t in batch.column(1)]
                kept = [h[:keep] for h in found]
                ends = np.cumsum([0, *map(len, kept)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([xxhash.xxh3_128_digest(h.tobytes()) for h in found], pa.binary()),
                     pa.array([len(h) for h in found], pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *kept]))],
                    names=["doc_id", "set_id", "n", "hashes"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {id_type}, set_id binary, n long, hashes array<long>")


def rare_values(classes: DataFrame, min_share: float) -> DataFrame:
    """Inverted lists ``(value, node, n, weight)`` of the sketch values that similar classes must share.

    Classes with at least ``min_share`` of their sketches in common share one of the rarest values of
    each. Values of a single class lead nowhere and are left out. ``weight`` grows with the number of
    classes that share a class's values.
    """
    values = classes.select("node", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("df")).filter("df > 1")
    ranked = (values.join(shared, "value").groupBy("node")
              .agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("common"), F.sum(F.log("df")).alias("weight")))
    size = F.size("sketch")
    needed = size - F.ceil(size * min_share - 1e-9) + 1 - (size - F.size("common"))
    return (ranked.join(classes, "node").filter(needed > 0)
            .select("node", "n", "weight", F.explode(F.slice("common", F.lit(1), needed.cast("int"))).alias("v"))
            .select("v.value", "node", "n", "weight"))


def full_sets(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """``(node, hashes)`` for ``nodes (node, set_id, first_id)``, hashed again from the text of one row of each.

    ``docs`` has the id and the text. The ids wanted go to the texts while they are few enough to broadcast.
    """
    id_col, text_col = docs.columns
    ids = broadcast_if_small(nodes.select(F.col("first_id").alias("wanted_id")), IDS_TO_BROADCAST)
    sets = shingle_sets(docs.join(ids, F.col(id_col).eqNullSafe(F.col("wanted_id")), "left_semi"), id_col, text_col, shingle_words)
    # Rows may share an id, so the set's name decides whose row it is.
    wanted = nodes.select("node", F.col("set_id").alias("wanted_set"), "first_id")
    return (sets.join(wanted, (F.col("set_id") == F.col("wanted_set")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
            .dropDuplicates(["node"]).select("node", "hashes"))


class SimilarSets:
    """Decides which pairs of classes are similar, by ``classes (node, sketch)`` and ``sets (node, hashes)``."""

    def __init__(self, classes: DataFrame, sets: DataFrame, min_percent: int, sketch_size: int, min_share: float):
        self.classes, self.sets = classes, sets
        self.min_percent, self.sketch_size, self.min_share = min_percent, sketch_size, min_share

    def links(self, pairs: DataFrame) -> DataFrame:
        """The ``pairs (lo, hi)`` whose full sets reach the similarity."""
        side = lambda table, name, value: table.select(F.col("node").alias(name), F.col(value).alias(f"{name}_{value}"))
        union = F.slice(F.array_sort(F.array_union("lo_sketch", "hi_sketch")), 1, self.sketch_size)
        both = F.size(F.array_intersect(F.array_intersect("lo_sketch", "hi_sketch"), union))
        likely = (pairs.join(side(self.classes, "lo", "sketch"), "lo").join(side(self.classes, "hi", "sketch"), "hi")
                  .filter(both >= self.min_share * F.size(union)).select("lo", "hi").checkpoint())
        common = F.size(F.array_intersect("lo_hashes", "hi_hashes"))
        return (likely.join(side(self.sets, "lo", "hashes"), "lo").join(side(self.sets, "hi", "hashes"), "hi")
                .filter(100 * common >= self.min_percent * (F.size("lo_hashes") + F.size("hi_hashes") - common))
                .select("lo", "hi").checkpoint())


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi")]


def central_pairs(lists: DataFrame, min_percent: int) -> DataFrame:
    """Each class with the most central one of each of its lists, where their sizes allow a link."""
    centres = lists.groupBy("value").agg(F.max(F.struct("weight", "node", "n")).alias("centre"))
    met = lists.join(centres, "value").filter(F.col("node") != F.col("centre.node")).filter(
        100 * F.least("n", "centre.n") >= min_percent * F.greatest("n", "centre.n"))
    return met.select(*_pair("node", "centre.node")).distinct()


def _apart(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """``lists`` with each node's ``component``, without those whose members all have the same one."""
    grouped = lists.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_lists = grouped.groupBy("value").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a < b")
    return grouped.join(open_lists, "value", "left_semi")


def rare_shingles(nodes: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Inverted lists ``(value, node, n, weight, reach)`` of the rarest shingles in the full sets of ``nodes (node, n)``.

    Sets of ``n`` and ``m`` shingles reach the similarity ``p`` only if they share ``p / (1 + p) * (n + m)``.
    So with the shingles in order of rarity, a shared one must come while that many are still left;
    ``reach`` is the largest ``m`` for which it does.
    """
    p = min_percent / 100
    values = sets.select("node", F.explode("hashes").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("df")).filter("df > 1")
    common = values.join(shared, "value").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("df", "value"))).alias("common"), F.sum(F.log("df")).alias("weight"))
    # What no other set has comes first of all and meets nothing.
    first = F.col("n") - F.size("common")
    early = F.slice("common", F.lit(1), F.greatest(F.lit(0), F.floor((1 - p) * F.col("n") + 1e-6) + 1 - first).cast("int"))
    return (nodes.join(common, "node").select("node", "n", "weight", first.alias("first"), F.posexplode(early).alias("at", "v"))
            .select("v.value", "node", "n", "weight",
                    ((F.col("n") - F.col("first") - F.col("at")) * ((1 + p) / p) - F.col("n") + 1e-6).alias("reach")))


def pairs_apart(lists: DataFrame, groups: DataFrame, min_percent: int) -> DataFrame:
    """All pairs that share a list of ``rare_shingles``, lie in different ``groups`` and are in each other's reach.

    The larger set looks in the bands of sizes it can reach, the smaller one waits in its own.
    """
    p, met = min_percent / 100, _apart(lists, groups)
    band = lambda size: F.floor(F.log(size) / log(BAND)).cast("int")
    smaller = met.filter("reach >= n").select("value", band(F.col("n")).alias("band"), F.col("node").alias("small"), F.col("n").alias("m"),
                                              F.col("component").alias("other"))
    larger = met.withColumn("band", F.explode(F.sequence(band(p * F.col("n") - 1e-6), band(F.least("n", "reach")))))
    return (larger.join(smaller, ["value", "band"])
            .filter((F.col("component") != F.col("other")) & F.col("m").between(p * F.col("n") - 1e-6, F.least("n", "reach")))
            .select(*_pair("node", "small")).distinct())


def _joined_at_centres(links: DataFrame, rounds: int = 3) -> DataFrame:
    """``(node, component)``: classes with the same value are linked, though linked ones may differ.

    Links of classes with a common centre get one value in two rounds; whole components are not needed
    where they only save comparisons.
    """
    both = both_directions(links).checkpoint()
    labels = both.groupBy("src").agg(F.min(F.least("src", "dst")).alias("component"))
    for _ in range(rounds - 1):
        labels = (both.join(labels.withColumnRenamed("src", "dst"), "dst").groupBy("src")
                  .agg(F.min(F.least("src", "component")).alias("component")))
    return labels.withColumnRenamed("src", "node")


def _groups(links: DataFrame) -> DataFrame:
    ends = links.select("lo").union(links.select("hi")).distinct()
    return connected_components(links, ends).select(F.col("id").alias("node"), "component")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                          min_percent: int = MIN_PERCENT, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row.

    Rows link when their sets of shingles share at least ``min_percent`` of their union.
    ``component_id`` is the smallest id that links lead to, the row's own included, and ``kept`` marks
    the row that has it. A row without words (null, empty or blank) links with nothing. A null id names
    a group only if no other does. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    marked = shingle_sets(docs, id_col, text_col, shingle_words, sketch_size).checkpoint()
    classes = (marked.filter("n > 0").groupBy("set_id")
               .agg(F.min("doc_id").alias("first_id"), F.first("n").alias("n"), F.first("hashes").alias("sketch"))
               .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    min_share = min_percent / 100 - ESTIMATE_SLACK
    lists = rare_values(classes, min_share).checkpoint()
    listed = classes.join(lists.select("node").distinct(), "node", "left_semi").checkpoint()
    sets = full_sets(docs.select(id_col, text_col), listed, shingle_words).checkpoint()
    free_shuffles(docs.sparkSession)
    similar = SimilarSets(listed, sets, min_percent, sketch_size, min_share)
    rare = rare_shingles(listed.select("node", "n"), sets, min_percent).checkpoint()
    links = similar.links(central_pairs(lists, min_percent).union(central_pairs(rare, min_percent)).distinct())
    free_shuffles(docs.sparkSession)
    links = links.union(similar.links(pairs_apart(rare, _joined_at_centres(links), min_percent)))
    free_shuffles(docs.sparkSession)
    groups = _groups(links)
    free_shuffles(docs.sparkSession)
    named = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_set = named.join(smallest, "component").select("set_id", "component_id")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (marked.drop("hashes").join(by_set, "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of four words."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4)
