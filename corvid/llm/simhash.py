"""Near-duplicate documents by SimHash, with a segment-popcount grid as candidate search.

Fingerprints that share no three of five parts with another one cannot be near any and go no further.
A fingerprint is cut into sixteen 4-bit segments. The bit counts of the segments place it in a
grid, where the Manhattan distance of two fingerprints never exceeds the number of bits in which
they differ. Fingerprints within distance two share at least one cell when each visits its own
cell and those one step away, so the range join is one grouping by cell. Fingerprints that meet
no other one in any cell are done. The others are verified exactly in the same way among the
fingerprints themselves: two differ in at most two bits precisely when they share a value that is
at most one bit away from both. Every member of such a meeting links to its smallest member, so
the number of links grows with the fingerprints and not with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.graph import connected_components
from corvid.operators.joins import broadcast_if_small
from corvid.session import checkpoint_root
from corvid.tables import read_table

SHINGLE_WORDS = 3
HASH_SEED = 42


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: the bits that are set in over half of the shingle hashes.

    Words are lower-cased in A-Z. A text with fewer words than a shingle is one shingle; a text
    without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32).tolist()
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(line)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], HASH_SEED) for a, b in zip(starts, ends[min(shingle_words, len(ends)) - 1:])])
    n = len(hashes) // 8
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 20):
        bits = np.unpackbits(np.frombuffer(hashes[at:at + (1 << 20)], np.uint8)).reshape(-1, 64)
        total += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)`` for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fp"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {id_type}, fp long")


def segment_counts(fp: Column) -> Column:
    """Bit counts of the sixteen 4-bit segments, each in its own four bits of a long."""
    lowest = F.lit(0x1111111111111111)
    bits = [F.shiftrightunsigned(fp, i).bitwiseAND(lowest) for i in range(4)]
    return bits[0] + bits[1] + bits[2] + bits[3]


def grid_cells(fp: Column) -> Column:
    """The fingerprint's own cell and every cell one step away."""
    own = segment_counts(fp)
    steps = [own]
    for i in range(0, 64, 4):
        count = F.shiftrightunsigned(own, i).bitwiseAND(F.lit(15))
        steps += [F.when(count < 4, own + F.lit(1 << i)), F.when(count > 0, own - F.lit(1 << i))]
    return F.array_compact(F.array(*steps))


def near_values(fp: Column) -> Column:
    """The fingerprint and the 64 values that differ from it in one bit."""
    return F.array(fp, *(fp.bitwiseXOR(F.lit((1 << i) - (i == 63) * (1 << 64))) for i in range(64)))


def with_company(fps: DataFrame) -> DataFrame:
    """The values of ``fp`` that share three of their five parts with another one.

    Two differing bits touch at most two parts, so no near pair is lost, and hardly any other remains.
    """
    ends = [0, 13, 26, 39, 52, 64]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(ends, ends[1:])]
    masks = [sum(three) for three in combinations(parts, 3)]
    shares = [F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m - (m >> 63 << 64)))) for i, m in enumerate(masks)]
    keys = fps.select("fp", F.explode(F.array(*shares)).alias("share"))
    met = keys.groupBy("share").agg(F.min("fp").alias("a"), F.max("fp").alias("b")).filter("a < b").select("share")
    return keys.join(met, "share", "left_semi").select("fp").distinct()


def fingerprint_links(fps: DataFrame) -> DataFrame:
    """Links ``(lo, hi)`` that connect all distinct values of ``fp`` differing in at most two bits."""
    cells = with_company(fps).checkpoint().select("fp", F.explode(grid_cells(F.col("fp"))).alias("cell"))
    shared = (cells.groupBy("cell").agg(F.min("fp").alias("a"), F.max("fp").alias("b"))
              .filter("a < b").select("cell"))
    close = cells.join(shared, "cell", "left_semi").select("fp").distinct()
    values = close.select("fp", F.explode(near_values(F.col("fp"))).alias("value"))
    hubs = (values.groupBy("value").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi"))
            .filter("lo < hi").select("value", "lo"))
    return (values.join(hubs, "value").filter("lo < fp")
            .select("lo", F.col("fp").alias("hi")).distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row.

    ``component_id`` is the smallest id that can be reached over links between fingerprints that
    differ in at most two bits, the row itself included; ``fingerprint`` is written as 16
    hexadecimal digits. Rows with null or empty text have fingerprint zero and link like others.
    A null id is ignored as a component's name unless the component has no other.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    classes = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = fingerprint_links(classes.select("fp")).checkpoint()
    ends = links.select("lo").union(links.select("hi")).distinct()
    groups = connected_components(links, ends).select(F.col("id").alias("fp"), F.col("component"))
    named = classes.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_fp = named.join(smallest, "component").select("fp", "component_id")
    return marked.join(by_fp, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` whose id names their near-duplicate group, columns unchanged."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words)
    names_group = F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id")))
    # Far fewer rows go than stay, so their ids can mostly be sent to the texts.
    gone = groups.groupBy("doc_id").agg(names_group.alias("stays")).filter("not stays").select(F.col("doc_id").alias("gone_id")).checkpoint()
    return (docs.select(F.struct("*").alias("doc"))
            .join(broadcast_if_small(gone), F.col(f"doc.{id_col}").eqNullSafe(F.col("gone_id")), "left_anti").select("doc.*"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest document id."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
