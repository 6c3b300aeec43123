"""Exact deduplication of texts by Grace hashing.

Texts are equal when they are identical after each run of white space becomes one space. Every
input task first folds its own copies together, so a text that makes up a third of the corpus
sends one row per task to the shuffle. Rows then meet by content hash, and each task folds its
share again. A fold inserts rows into an open-addressing table that compares complete contents;
when the distinct texts outgrow the memory budget, table and remaining rows are dealt to spill
files by further hash bits, and each file is folded in turn.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.llm.words import SPACE_RUN, free_name, whole_text
from corvid.tables import read_table

#: Bytes of distinct text that one table may hold before it spills.
TABLE_BYTES = 64 << 20
FAN_OUT_BITS = 4
#: The lowest bits pick the table slot, the levels use the bits above.
LEVELS = 8
BATCH_BYTES = 16 << 20


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes of the text with each run of white space as one space; null is empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    inner = b" ".join(raw.split())
    if not inner:
        return b" " if raw else b""
    return b" " * raw[:1].isspace() + inner + b" " * raw[-1:].isspace()


class ContentTable:
    """Open-addressing table with linear probing; equal contents share one row."""

    def __init__(self, text_at: int, merge: Callable[[tuple, tuple], tuple]):
        self.text_at, self.merge = text_at, merge
        self.slots = [-1] * 1024
        self.hashes: list[int] = []
        self.rows: list[tuple] = []
        self.bytes = 0

    def add(self, key: int, row: tuple) -> None:
        mask = len(self.slots) - 1
        at = key & mask
        while (held := self.slots[at]) >= 0:
            if self.hashes[held] == key and self._same(self.rows[held], row):
                self.rows[held] = self.merge(self.rows[held], row)
                return
            at = (at + 1) & mask
        self.slots[at] = len(self.rows)
        self.hashes.append(key)
        self.rows.append(row)
        self.bytes += len(row[self.text_at] or "") + 200
        if 2 * len(self.rows) > len(self.slots):
            self._grow()

    def _same(self, a: tuple, b: tuple) -> bool:
        x, y = a[self.text_at], b[self.text_at]
        return x == y or normalised(x) == normalised(y)

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        mask = len(self.slots) - 1
        for i, key in enumerate(self.hashes):
            at = key & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = i


def fold_equal(records: Iterable[tuple[int, tuple]], text_at: int, merge: Callable[[tuple, tuple], tuple],
               budget: int = TABLE_BYTES, level: int = 0) -> Iterator[tuple[int, tuple]]:
    """Yield one ``(hash, row)`` per distinct text of ``records``, spilling beyond ``budget`` bytes."""
    table = ContentTable(text_at, merge)
    records = iter(records)
    for key, row in records:
        table.add(key, row)
        if table.bytes > budget and len(table.rows) > 1 and level < LEVELS:
            break
    else:
        yield from zip(table.hashes, table.rows)
        return
    shift = 64 - FAN_OUT_BITS * (level + 1)
    with tempfile.TemporaryDirectory(prefix="grace-") as folder:
        files = [open(f"{folder}/{i}", "w+b") for i in range(1 << FAN_OUT_BITS)]
        try:
            for key, row in chain(zip(table.hashes, table.rows), records):
                pickle.dump((key, row), files[(key >> shift) % len(files)], pickle.HIGHEST_PROTOCOL)
            del table
            for f in files:
                f.seek(0)
                yield from fold_equal(_unpickled(f), text_at, merge, budget, level + 1)
                f.close()
        finally:
            for f in files:
                f.close()


def _unpickled(f) -> Iterator[tuple[int, tuple]]:
    while True:
        try:
            yield pickle.load(f)
        except EOFError:
            return


def _merge(id_at: int) -> Callable[[tuple, tuple], tuple]:
    """Keep the row with the smallest id (null last, then by all values) and add up the copies."""
    def order(row: tuple):
        return row[id_at] is None, row[id_at]

    def merge(a: tuple, b: tuple) -> tuple:
        x, y = order(a), order(b)
        first = a if x < y or (x == y and repr(a[:-1]) <= repr(b[:-1])) else b
        return (*first[:-1], a[-1] + b[-1])
    return merge


def _batches(rows: Iterable[tuple], types: list[pa.DataType], names: list[str],
             text_at: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text_at] or "") + 100
        if size > BATCH_BYTES:
            yield _batch(held, types, names)
            held, size = [], 0
    if held:
        yield _batch(held, types, names)


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   copies_col: str | None = None, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One whole row per distinct text: the one with the smallest id.

    ``copies_col`` names an extra column with the number of rows that had the text. Null texts
    equal empty ones. A null id comes after all others; rows that tie on the id are ordered by
    their values. Further columns pass through whatever their names. An empty table stays empty.
    """
    hashed, copies = free_name(docs, "content_hash"), copies_col or free_name(docs, "copies")
    id_at, text_at = docs.columns.index(id_col), docs.columns.index(text_col)
    width = len(docs.columns)
    schema = T.StructType([*docs.schema.fields, T.StructField(copies, T.LongType()), T.StructField(hashed, T.LongType())])

    def fold(batches: Iterator[pa.RecordBatch], first: bool) -> Iterator[pa.RecordBatch]:
        types: list[pa.DataType] = []

        def records():
            for batch in batches:
                types[:] = [*batch.schema.types[:width], pa.int64(), pa.int64()]
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    if first:
                        yield xxhash.xxh3_64_intdigest(normalised(row[text_at])), (*row, 1)
                    else:
                        yield row[-1] % (1 << 64), row[:-1]

        found = fold_equal(records(), text_at, _merge(id_at), table_bytes)
        rows = ((*row, key - (key >> 63 << 64)) for key, row in found)
        yield from _batches(rows, types, schema.names, text_at)

    local = docs.mapInArrow(lambda batches: fold(batches, True), schema)
    whole = local.repartition(hashed).mapInArrow(lambda batches: fold(batches, False), schema)
    return whole.drop(hashed) if copies_col else whole.drop(hashed, copies)


def duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the id of the row that stays for the text and ``group_size`` the number of rows
    that have it. The digest of the normalised text brings each class to its rows, so no list of
    members is built and adaptive execution can split the join of a very frequent text.
    """
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    digest = F.sha2(F.regexp_replace(whole_text("text"), SPACE_RUN, " "), 256)
    classes = distinct_texts(narrow, copies_col="group_size").select(
        digest.alias("text_sha256"), F.col("doc_id").alias("keep_id"), "group_size")
    return (narrow.select("doc_id", digest.alias("text_sha256")).join(classes, "text_sha256", "left")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat the text of another one, and which row of each text stays."""
    return duplicate_report(read_table(spark, data_dir, "documents"))
