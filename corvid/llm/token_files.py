"""Token-id files, compressed by an adaptive context-mixing range coder.

Documents are put in order of their id, tokenised, and written in blocks of about a million ids.
A block starts with an empty model and carries a checksum, so each can be read alone and damage
stays within one. Blocks are rows of a Parquet table, whose committed write survives lost
executors, next to the ids and lengths of their documents.

Inside a block the ids are cut into lanes that are coded side by side, one id of each lane at a
time, with one range coder per lane and one model for all. The model predicts from the two ids
before (order 2), the one before (order 1) and from how often ids occur (order 0). How often the
first two were right, at their present confidence, decides how much of the range each of the
three gets.
"""

from __future__ import annotations

import codecs
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corvid.llm.bpe import PLAIN_WORD, byte_letters, tokenizer_file
from corvid.llm.words import whole_text
from corvid.session import fresh_dir
from corvid.tables import read_table

BLOCK_IDS = 1 << 20
MAX_LANES = 4096
END_ID = 2
#: Texts encoded at a time.
SLICE_BYTES = 8 << 20
#: Pieces remembered by a worker before the memory starts anew; results do not depend on it.
REMEMBERED_PIECES = 1_000_000
#: The pieces of plain words in lower case, and the ends of their lines.
PIECE = re.compile("[a-zß-öø-ÿ]+|[0-9]|\n|[^a-z0-9ß-öø-ÿ\n]+")
#: Stands among ids for the end of a word.
WORD_END = np.uint32(0xFFFFFFFF)

_TOTAL_BITS, _ORDER0_BITS = 28, 20
_LEAST_RANGE = np.uint64(1 << 40)
_HASH_BITS = 20
_CONFIDENCES = 8


class MixedModel:
    """Predictions of order 0 to 2 for a vector of lanes, and the weights that mix them.

    Orders 1 and 2 keep one number for each context: the id that came last, and in the lowest bits
    how often in a row it has been right.
    """

    def __init__(self, vocabulary: int, lanes: int):
        self.counts = np.zeros(vocabulary, np.int64)
        self.tables = [np.zeros(vocabulary, np.int32), np.zeros(1 << _HASH_BITS, np.int32)]
        # For each order: how often each confidence was wrong and right.
        self.outcomes = np.zeros((2, 2, _CONFIDENCES), np.int64)
        self.last, self.before = np.zeros(lanes, np.int32), np.zeros(lanes, np.int32)
        self.pending: list[np.ndarray] = []
        self.steps = 0
        self._spread()

    def _spread(self) -> None:
        room = (1 << _ORDER0_BITS) - len(self.counts)
        self.sizes = 1 + self.counts * room // max(1, int(self.counts.sum()))
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        self.owners: np.ndarray | None = None

    def predict(self) -> None:
        """Set the guesses of both orders and their weights, in 256ths of the range, for the next ids."""
        self.places = self.last, (self.last * np.int32(49157) + self.before * np.int32(12289)) & np.int32((1 << _HASH_BITS) - 1)
        self.entries = [t.take(p) for t, p in zip(self.tables, self.places)]
        self.guesses = [e >> 3 for e in self.entries]
        self.trusts = [e & 7 for e in self.entries]
        one, two = 200 * self.outcomes[:, 1] // (self.outcomes.sum(1) + 8)
        self.two = two.take(self.trusts[1])
        self.one = one.take(self.trusts[0]) * (255 - self.two) >> 8
        self.used = self.one + self.two

    def learn(self, ids: np.ndarray) -> None:
        for k in (0, 1):
            hit, trust = self.guesses[k] == ids, self.trusts[k]
            self.outcomes[k] += np.bincount(trust + (hit << 3), minlength=2 * _CONFIDENCES).reshape(2, _CONFIDENCES)
            self.tables[k][self.places[k]] = np.where(hit, self.entries[k] + (trust < _CONFIDENCES - 1), ids << 3)
        self.before, self.last = self.last, ids
        self.pending.append(ids)
        self.steps += 1
        # Shares of single ids change less and less, so they are worked out at growing distances.
        if len(self.pending) >= max(4, self.steps // 8):
            self.counts += np.bincount(np.concatenate(self.pending), minlength=len(self.counts))
            self.pending = []
            self._spread()

    def slots(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id's part of the range."""
        by_two = (ids == self.guesses[1]) & (self.two > 0)
        by_one = (ids == self.guesses[0]) & (self.one > 0) & ~by_two
        rest = 256 - self.used
        start = (self.used << _ORDER0_BITS) + self.starts.take(ids) * rest
        width = self.sizes.take(ids) * rest
        for which, begin, share in ((by_two, None, self.two), (by_one, self.two, self.one)):
            at = np.flatnonzero(which)
            start[at] = 0 if begin is None else begin[at] << _ORDER0_BITS
            width[at] = share[at] << _ORDER0_BITS
        return start.view(np.uint64), width.view(np.uint64)

    def ids_at(self, points: np.ndarray) -> np.ndarray:
        """The ids in whose parts of the range the points lie."""
        if self.owners is None:
            self.owners = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        unit = points >> _ORDER0_BITS
        # Exact: quotients of numbers this small are further from the next integer than rounding reaches.
        rest = (np.maximum(points - (self.used << _ORDER0_BITS), 0) / (256 - self.used)).astype(np.int64)
        found = self.owners.take(rest, mode="clip")
        return np.where(unit < self.two, self.guesses[1], np.where(unit < self.used, self.guesses[0], found))


def _lanes(n: int) -> tuple[int, int]:
    lanes = min(MAX_LANES, max(1, n // 128))
    return lanes, -(-n // lanes)


def _unsettled(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lanes that must move on by 16 bits, and which of them must first shorten their range."""
    settled = (low ^ (low + span)) >> np.uint64(48) == 0
    short = ~settled & (span < _LEAST_RANGE)
    return np.flatnonzero(settled | short), short


def compress(ids: np.ndarray, vocabulary: int) -> bytes:
    """One block: lengths of the lanes' outputs, then the outputs, in 16-bit words."""
    lanes, steps = _lanes(len(ids))
    grid = np.zeros(lanes * steps, np.int32)
    grid[:len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = MixedModel(vocabulary, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    out, at = np.zeros((lanes, 2 * steps + 8), np.uint16), np.zeros(lanes, np.int64)
    for now in grid:
        model.predict()
        start, width = model.slots(now)
        unit = span >> np.uint64(_TOTAL_BITS)
        low = low + start * unit
        span = width * unit
        while True:
            moved, short = _unsettled(low, span)
            if not len(moved):
                break
            span = np.where(short, (~low + np.uint64(1)) & (_LEAST_RANGE - np.uint64(1)), span)
            out[moved, at[moved]] = low[moved] >> np.uint64(48)
            at[moved] += 1
            low[moved] <<= np.uint64(16)
            span[moved] <<= np.uint64(16)
        model.learn(now)
    for i in range(4):
        out[np.arange(lanes), at] = low >> np.uint64(48)
        low <<= np.uint64(16)
        at += 1
    return at.astype("<u4").tobytes() + out[np.arange(out.shape[1]) < at[:, None]].astype("<u2").tobytes()


def decompress(data: bytes, n: int, vocabulary: int) -> np.ndarray:
    """The ``n`` ids of one block."""
    lanes, steps = _lanes(n)
    lengths = np.frombuffer(data, "<u4", lanes).astype(np.int64)
    words = np.concatenate([np.frombuffer(data, "<u2", offset=4 * lanes), np.zeros(4, "<u2")]).astype(np.uint64)
    at = np.cumsum(lengths) - lengths
    model = MixedModel(vocabulary, lanes)
    low, span, code = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64), np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = code << np.uint64(16) | words[at]
        at += 1
    grid = np.empty((steps, lanes), np.int32)
    for row in grid:
        model.predict()
        unit = span >> np.uint64(_TOTAL_BITS)
        points = np.minimum((code - low) // unit, np.uint64((1 << _TOTAL_BITS) - 1)).astype(np.int64)
        now = row[:] = model.ids_at(points)
        start, width = model.slots(now)
        low = low + start * unit
        span = width * unit
        while True:
            moved, short = _unsettled(low, span)
            if not len(moved):
                break
            span = np.where(short, (~low + np.uint64(1)) & (_LEAST_RANGE - np.uint64(1)), span)
            code[moved] = code[moved] << np.uint64(16) | words[at[moved]]
            at[moved] += 1
            low[moved] <<= np.uint64(16)
            span[moved] <<= np.uint64(16)
        model.learn(now.copy())
    return grid.T.reshape(-1)[:n]


class WordEncoder:
    """Encodes columns of texts with the tokenizers library, each different word of a column once.

    For lower-casing vocabularies whose tokens never cross white space, such as those with word-end
    marks. Words of Latin letters, digits and plain signs are cut into pieces here, and pieces not
    remembered go straight to the library's merges; all other words take its whole way.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = self.tokenizer.get_vocab_size()
        self.merge = self.tokenizer.model.tokenize
        letters = byte_letters()
        letters[ord("\n")] = "\n"
        self.letters = "".join(letters)
        self.pieces: dict[str, bytes] = {}

    def _learn(self, fresh: list[str]) -> None:
        merge = self.merge
        as_letters = codecs.charmap_decode("\n".join(fresh).encode(), "strict", self.letters)[0]
        for piece, text in zip(fresh, as_letters.split("\n")):
            self.pieces[piece] = array("I", [t.id for t in merge(text)]).tobytes()

    def _ids_of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different words in one array, and where those of each word start and how many they are."""
        plain = pc.match_substring_regex(words, f"^(?:{PLAIN_WORD.pattern})?$")
        # One line for each word, empty for those that are not plain.
        lines = pc.if_else(plain, words, pa.scalar("", words.type))
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")[0].as_py() + "\n"
        pieces = PIECE.findall(text.lower())
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces.clear()
        self.pieces["\n"] = WORD_END.tobytes()
        self._learn(list(set(pieces).difference(self.pieces)))
        ids = np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), np.uint32)
        ends = np.flatnonzero(ids == WORD_END)
        starts = np.concatenate([[0], ends[:-1] + 1])
        lengths = ends - starts

        others = np.flatnonzero(~plain.to_numpy(zero_copy_only=False))
        found, size = [ids], len(ids)
        for i in range(0, len(others), 10_000):
            some = others[i:i + 10_000]
            raw = [w.decode("utf-8", "replace") for w in words.take(pa.array(some)).cast(pa.binary()).to_pylist()]
            for k, e in zip(some, self.tokenizer.encode_batch_fast(raw, add_special_tokens=False)):
                found.append(np.array(e.ids, np.uint32))
                starts[k], lengths[k] = size, len(e)
                size += len(e)
        return np.concatenate(found), starts, lengths

    def encode(self, texts: pa.Array | list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        if isinstance(texts, list):
            texts = pa.array(texts, pa.string())
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids, starts, lengths = self._ids_of_words(words.dictionary)
        which = words.indices.to_numpy()
        lengths = lengths[which]
        ends = np.cumsum(lengths)
        flat = ids[np.arange(ends[-1]) + np.repeat(starts[which] - ends + lengths, lengths)]
        last_words = np.cumsum(pc.list_value_length(split).to_numpy()) - 1
        return np.split(flat, ends[last_words[:-1]])


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def _slices(batch: pa.RecordBatch, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """The rows in slices whose texts have ``SLICE_BYTES`` at most, or of one longer text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        after = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(first, after - first)
        first = after


def write_token_blocks(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID, id_col: str = "doc_id",
                       text_col: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of all texts to ``path`` in ascending order of document id.

    Each text ends with ``end_id``; null texts are empty. Null ids come first, and rows that share
    an id are ordered by a hash of their text. An empty table gives an empty folder of blocks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        part, first = TaskContext.get().partitionId(), 0
        held: list[tuple] = []
        size = 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate([i for _, i in held])
            columns = [[part], [first], [[d for d, _ in held]], [[len(i) for _, i in held]], [zlib.crc32(ids.astype("<u4").tobytes())],
                       [compress(ids, encoder.size)]]
            types = [pa.int32(), pa.int64(), pa.list_(id_kind), pa.list_(pa.int64()), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              names=["part", "first_id", "doc_ids", "lengths", "checksum", "data"])

        for batch in batches:
            id_kind = batch.schema.types[0]
            for some in _slices(batch, batch.column(1)):
                for doc, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1))):
                    held.append((doc, np.append(ids, np.uint32(end_id))))
                    size += len(ids) + 1
                    if size >= block_ids:
                        yield block()
                        held, first, size = [], first + size, 0
        if held:
            yield block()

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(run, f"part int, first_id long, doc_ids array<{id_type}>, lengths array<long>, checksum long, data binary")
     .write.parquet(path))


def read_token_blocks(spark: SparkSession, path: str, vocabulary: int) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each document, decoded from the blocks.

    ``start`` is the number of ids of all documents before it. A block whose ids do not match its
    checksum stops the job.
    """
    blocks = spark.read.parquet(path)
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum([0, *row["lengths"]])
                ids = decompress(row["data"], int(ends[-1]), vocabulary).astype("<u4")
                if zlib.crc32(ids.tobytes()) != row["checksum"]:
                    raise ValueError(f"damaged token block {row['part']}:{row['first_id']}")
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
                n = len(sums)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                     pa.array(row["first_id"] + ends[:-1], pa.int64()), pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                    names=["part", "doc_id", "place", "n_tokens", "ids_crc32"])

    # One row per written partition, few enough for one window.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("part").alias("p"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    found = (blocks.select("part", "first_id", "doc_ids", "lengths", "checksum", "data")
             .mapInArrow(run, f"part int, doc_id {id_type}, place long, n_tokens long, ids_crc32 long"))
    return found.join(offsets, F.col("part") == F.col("p")).select(
        "doc_id", (F.col("offset") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in the token files, and a checksum of its ids, read back from them."""
    tokenizer_json = tokenizer_file()
    path = fresh_dir(spark, "token-blocks")
    write_token_blocks(read_table(spark, data_dir, "documents"), path, tokenizer_json)
    return read_token_blocks(spark, path, Tokenizer.from_str(tokenizer_json).get_vocab_size())
