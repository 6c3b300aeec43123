"""Language-model scores by prediction by partial matching over bytes.

Every byte of a word, and its end, is predicted by a trie of the contexts before it. The longest
context reaches back to the start of the word, within the text's variety, such as its language.
Then comes the same context in all texts, then the last three bytes of the word, two, one and none.
A context predicts the bytes it has seen by their counts and gives the number of distinct ones
among them as weight to an escape (method C). The escape leads to the next shorter context, from
whose prediction the bytes already excluded are taken out and the rest scaled up. White space is
predicted in the same way from the white space and word ends before it.

The contexts of a word lie within it, so each different word is scored once, among its neighbours in
byte order, and texts add up the scores of their words. The document adapts them: words it has used
before gain probability. A text is scored by its own variety, and naming that is paid for in its
code length.

Every score comes with a baseline: the smoothed unigram probability of the text's words. Words that
make up at least one in 1,048,576 tokens, of which there cannot be more than that, are looked up in
place; the others meet their scores and counts in a join.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.session import stored
from corvid.tables import read_table

#: A byte that UTF-8 never uses: stands before and after each text and each word.
EDGE = b"\xff"
FREQUENT_SHARE = 1 / (1 << 20)
SMOOTHING = 0.1
#: How many words of a document weigh as much as the corpus in predicting its next word.
ADAPTATION = 4000.0
#: Bytes of a word, from its start, that are predicted by all bytes before them. Later ones have contexts of three bytes.
REACH = 32
#: For each byte, whether it ends a word.
GAP = np.isin(np.arange(256), [32, *range(9, 14), 255])
#: In place of a variety: marks sequences of white space and word ends.
SPACING = -1
#: Text taken at a time when counting and when scoring, and text whose words are scored by one task.
COUNT_BYTES, SCORE_BYTES, TASK_BYTES = 8 << 20, 2 << 20, 32 << 20


def lowered(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z in lower case; null is empty."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def codes_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and end of each text: the byte with the three before it as one number.

    Also the index at which each text begins.
    """
    stream = np.frombuffer(b"".join([b"".join([EDGE * 3, t, EDGE]) for t in texts]), np.uint8).astype(np.uint32)
    codes = stream[3:] | stream[2:-1] << 8 | stream[1:-2] << 16 | stream[:-3] << 24
    starts = np.cumsum([0] + [len(t) + 4 for t in texts[:-1]])
    real = np.ones(len(codes), bool)
    for i in range(3):
        real[starts[1:] - 1 - i] = False
    return codes[real], starts - 3 * np.arange(len(texts))


def spacing_of(text: bytes) -> bytes:
    """The text with one letter in place of each word."""
    stream = np.frombuffer(text, np.uint8)
    gap = GAP[stream]
    return np.where(gap, stream, np.uint8(97))[gap | np.concatenate([[True], gap[:-1]])[:len(gap)]].tobytes()


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, n, len(found)).astype(np.int64)


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, variety, n)`` of ``(text, variety, held_out)``: how often each word occurs in texts that are learned from.

    Words of held-out texts alone have 0. Rows of the variety ``SPACING`` hold sequences of four bytes of white space and word ends.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 0, COUNT_BYTES):
            counts, spacing = defaultdict(Counter), []
            for text, variety, held_out in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text = lowered(text.as_py())
                if held_out:
                    counts[variety].update(dict.fromkeys(text.split(), 0))
                else:
                    counts[variety].update(text.split())
                    spacing.append(spacing_of(text))
            if spacing:
                codes, n = np.unique(codes_of(spacing)[0], return_counts=True)
                counts[SPACING] = {EDGE + int(c).to_bytes(4, "big"): k for c, k in zip(codes, n.tolist())}
            for variety, own in counts.items():
                words, n = list(own), list(own.values())
                for at in range(0, len(words), 1 << 16):
                    some = words[at:at + (1 << 16)]
                    yield pa.RecordBatch.from_arrays([pa.array(some, pa.binary()), pa.array(np.full(len(some), variety, np.int16)),
                                                      pa.array(n[at:at + (1 << 16)], pa.int64())], names=["word", "variety", "n"])

    return texts.mapInArrow(run, "word binary, variety short, n long").groupBy("word", "variety").agg(F.sum("n").alias("n"))


def predictions(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Byte probabilities of contexts (rows) from their counts and their shorter contexts' predictions."""
    seen = counts > 0
    total, distinct = counts.sum(1, keepdims=True), seen.sum(1, keepdims=True)
    others = np.where(seen, 0, shorter)
    rest = others.sum(1, keepdims=True)
    escape = np.where(rest > 0, distinct, 0)
    known = counts / np.maximum(total + escape, 1)
    passed_on = escape / np.maximum(total + escape, 1) / np.where(rest > 0, rest, 1)
    return np.where(total > 0, np.where(seen, known, passed_on * others), shorter)


def shares(first: np.ndarray, n: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What contexts make of one occurrence, and of the shorter context's prediction of a byte they have not seen.

    ``n`` and ``shorter``: counts and shorter predictions of the bytes after each context; ``first``: where each context's begin.
    """
    total, distinct = np.add.reduceat(n, first), np.add.reduceat((n > 0).astype(np.int64), first)
    rest = np.maximum(1 - np.add.reduceat(np.where(n > 0, shorter, 0), first), 1e-6)
    whole = np.maximum(total + distinct, 1)
    return 1 / whole, np.where(total > 0, distinct / whole / rest, 1)


class ByteModel:
    """Probabilities of a byte after the three before it, from counts of sequences."""

    def __init__(self, grams: np.ndarray, n: np.ndarray, long_grams: np.ndarray, long_n: np.ndarray):
        """``grams``: all three-byte sequences; ``long_grams``: all of four bytes, in ascending order."""
        two = np.zeros((65536, 256), np.float32)
        two.reshape(-1)[grams] = n
        one = two.reshape(256, 256, 256).sum(0, dtype=float)
        none = predictions(one.sum(0, keepdims=True), np.full((1, 256), 1 / 256))
        one = predictions(one, none)
        #: Log10 probabilities after the last two bytes.
        self.table = np.empty((65536, 256), np.float32)
        for at in range(0, 65536, 256):
            self.table[at:at + 256] = np.log10(predictions(two[at:at + 256], one))
        self.grams = long_grams.astype(np.uint32)
        self.contexts, first = np.unique(self.grams >> 8, return_index=True)
        self.seen, self.passed_on = np.empty(0), np.empty(0)
        if len(first):
            once, self.passed_on = shares(first, long_n, self._after_two(self.grams))
            self.seen = long_n * np.repeat(once, np.diff([*first, len(long_n)]))

    @classmethod
    def of(cls, codes: np.ndarray, n: np.ndarray) -> ByteModel:
        """From counts of four-byte sequences in ascending order."""
        return cls(*_summed(codes & 0xFFFFFF, n), codes, n)

    def _after_two(self, codes: np.ndarray) -> np.ndarray:
        return 10.0 ** self.table.reshape(-1)[codes & 0xFFFFFF].astype(float)

    def after_three(self, codes: np.ndarray) -> np.ndarray:
        """The probability of the last byte of each four-byte sequence after the others."""
        codes, back = np.unique(codes, return_inverse=True)
        found = self._after_two(codes)
        if len(self.grams):
            at = np.minimum(np.searchsorted(self.contexts, codes >> 8), len(self.contexts) - 1)
            found *= np.where(self.contexts[at] == codes >> 8, self.passed_on[at], 1)
            at = np.minimum(np.searchsorted(self.grams, codes), len(self.grams) - 1)
            found = np.where(self.grams[at] == codes, self.seen[at], found)
        return found[back]


class Trie:
    """Words in order, so that all that begin alike lie together, with their counts."""

    def __init__(self, starts: np.ndarray, groups: np.ndarray, last: np.ndarray, n: np.ndarray):
        """``starts``: the words' first bytes; ``groups``: words of different ones share no contexts; ``last``: index of the last byte to predict."""
        self.order = np.lexsort((starts, groups))
        letters = starts[self.order].view(np.uint8).reshape(len(starts), -1)
        differ = letters[1:] != letters[:-1]
        alike = np.where(differ.any(1), differ.argmax(1), REACH)
        alike[np.diff(groups[self.order]) != 0] = -1
        #: With how many first bytes of the word before each word begins; -1 in a new group.
        self.alike = np.concatenate([[-1], alike])
        self.last, self.n = last[self.order], n[self.order]

    def predicted(self, depth: int, shorter: np.ndarray) -> np.ndarray:
        """Probabilities of the words' bytes at ``depth`` after all before them; ``shorter``: those after a shorter context."""
        rows = np.flatnonzero(self.last >= depth)
        context, byte = np.cumsum(self.alike < depth)[rows], np.cumsum(self.alike <= depth)[rows]
        fresh = np.diff(byte, prepend=-1) != 0
        first = np.flatnonzero(fresh)
        n, below = np.add.reduceat(self.n[rows], first), shorter[self.order[rows[first]]]
        new = np.diff(context[first], prepend=-1) != 0
        of = np.cumsum(new) - 1
        once, passed_on = shares(np.flatnonzero(new), n, below)
        result = np.ones(len(self.last))
        result[self.order[rows]] = np.where(n > 0, n * once[of], passed_on[of] * below)[np.cumsum(fresh) - 1]
        return result


def outline(starts: list[bytes], varieties: list[int], n: list[int], low: bytes, high: bytes) -> Counter:
    """Counts by variety and first bytes, each cut after the first byte that differs from both ``low`` and ``high``.

    Of words between these two in byte order, others share only contexts that one of the two begins with.
    """
    found = Counter()
    if starts:
        letters = np.array(starts, f"S{REACH}").view(np.uint8).reshape(len(starts), -1)
        ways = [letters != np.array([w], f"S{REACH}").view(np.uint8) for w in (low, high)]
        until = np.max([np.where(w.any(1), w.argmax(1), REACH) for w in ways], 0) + 1
        for start, variety, k, end in zip(starts, varieties, n, until.tolist()):
            if k:
                found[variety, start[:end]] += k
    return found


def _whole(batches: Iterator[pa.RecordBatch]) -> tuple[list[bytes], list[bytes], np.ndarray, np.ndarray, int]:
    """Words, their first bytes, varieties and counts of one part, and its number."""
    table = pa.Table.from_batches(batches)
    words = table.column(0).to_pylist()
    return (words, [(w + EDGE)[:REACH] for w in words], table.column(1).to_numpy().astype(np.int64), table.column(2).to_numpy(),
            table.column(3)[0].as_py() if words else -1)


def _held(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
    return [b for b in batches if b.num_rows]


def word_scores(words: DataFrame) -> DataFrame:
    """``(key, variety, n, total, leads, score)`` of ``(word, variety, n, part)``: log10 probabilities of words.

    Parts are ranges of words in byte order, one to a partition. Contexts that reach into other parts are counted in
    all of them. ``total`` is the word's count in all varieties; one row of each word learned ``leads``.
    """
    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := _held(batches):
            texts, starts, varieties, n, part = _whole(held)
            ends = [(w + EDGE)[:REACH] for w in (min(texts), max(texts))]
            found = outline(starts, varieties.tolist(), n.tolist(), *ends)
            codes, counts = _summed(codes_of(texts)[0], np.repeat(n, [len(w) + 1 for w in texts]))
            codes, counts = codes[counts > 0], counts[counts > 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(found) + [-1] * len(codes), pa.int32()), pa.array([v for v, _ in found] + [0] * len(codes), pa.int16()),
                 pa.array([s for _, s in found] + [int(c).to_bytes(4, "big") for c in codes], pa.binary()),
                 pa.array([*found.values(), *counts.tolist()], pa.int64())], names=["part", "variety", "start", "n"])

    found = (words.mapInArrow(summary, "part int, variety short, start binary, n long")
             .groupBy("part", "variety", "start").agg(F.sum("n").alias("n")).toArrow())
    of_part, n = found.column(0).to_numpy(), found.column(3).to_numpy()
    grams = found.filter(of_part < 0).column(2).to_pylist()
    codes = np.frombuffer(b"".join(grams), ">u4").astype(np.uint32)
    order = np.argsort(codes)
    shared = words.sparkSession.sparkContext.broadcast((codes[order], n[of_part < 0][order], found.filter(of_part >= 0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _held(batches)
        if not held:
            return
        texts, starts, varieties, n, part = _whole(held)
        codes, counts, outlines = shared.value
        others = outlines.filter(outlines.column(0).to_numpy() != part)
        ends = [(w + EDGE)[:REACH] for w in (min(texts), max(texts))]
        beyond = outline(*(others.column(c).to_pylist() for c in (2, 1, 3)), *ends)
        own = len(texts)
        shorter = ByteModel.of(codes, counts).after_three
        starts += [s for _, s in beyond]
        every, at = codes_of(texts + starts[own:])
        chances = shorter(every)
        first = np.array(starts, f"S{REACH}")
        last = np.array([len(s) for s in starts]) - 1
        groups, all_n = np.concatenate([varieties, [v for v, _ in beyond]]).astype(np.int64), np.concatenate([n, [*beyond.values()]]).astype(np.int64)
        everywhere, apart = Trie(first, np.zeros(len(first), np.int64), last, all_n), Trie(first, groups, last, all_n)
        until = np.concatenate([[0], np.cumsum(np.log10(chances))])
        # What comes after the reach of the trie.
        scores = until[np.append(at[1:], len(every))] - until[at + last + 1]
        for depth in range(last.max() + 1):
            below = chances[np.minimum(at + depth, len(every) - 1)]
            scores += np.log10(apart.predicted(depth, everywhere.predicted(depth, below)))
        hashes = hashes_of(texts)
        _, leads, word = np.unique(hashes, return_index=True, return_inverse=True)
        total = np.bincount(word, n).astype(np.int64)[word]
        yield pa.RecordBatch.from_arrays(
            [pa.array(in_variety(varieties, hashes)), pa.array(varieties.astype(np.int16)), pa.array(n), pa.array(total),
             pa.array(np.isin(np.arange(own), leads) & (total > 0)), pa.array(scores[:own].astype(np.float32))],
            names=["key", "variety", "n", "total", "leads", "score"])

    return words.mapInArrow(run, "key long, variety short, n long, total long, leads boolean, score float")


def hashes_of(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">i8").astype(np.int64)


def times_before(texts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """How often each word has occurred in its text before; ``texts`` numbers the text of each word."""
    both = words.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + texts.astype(np.uint64)
    order = np.argsort(both, kind="stable")
    fresh = np.concatenate([[True], np.diff(both[order]) != 0])[:len(order)]
    place = np.arange(len(order))
    before = np.empty(len(order), np.int64)
    before[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return before


def in_variety(varieties: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """One number for each pair of a variety and a word hash."""
    return (keys.view(np.uint64) ^ varieties.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


@lru_cache(maxsize=1)
def _model(shared: Broadcast) -> tuple[ByteModel, list[np.ndarray], np.ndarray]:
    spacing, frequent, log_share = shared.value
    return ByteModel.of(*spacing), frequent, log_share


def _slices(batches: Iterator[pa.RecordBatch], text_at: int, size: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``size`` bytes of text, which bounds the arrays built from one."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(1, batch.column(text_at).nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _columns(df: DataFrame) -> list[np.ndarray]:
    return [c.to_numpy() for c in df.toArrow().columns]


def scored(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
           variety_col: str | None = None) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    ``held_out`` is a condition on the id; all other rows are learned from. Null is an empty text,
    which has its end as only token. ``variety_col`` names a column, such as the language, by which
    words are learned apart and scored. Repeated rows count and are scored as often as they occur.
    With nothing to learn from, bytes are equally likely.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text_col).alias("text"),
                       (F.pmod(F.xxhash64(variety_col), F.lit(1 << 15)) if variety_col else F.lit(0)).cast("short").alias("variety"))
    n_texts, size = rows.agg(F.count_if(~F.col("held_out")), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    counts = (word_counts(rows.select("text", "variety", "held_out")).repartitionByRange(1 + size // TASK_BYTES, "word")
              .withColumn("part", F.spark_partition_id()).persist(StorageLevel.DISK_ONLY))
    words = stored(word_scores(counts.filter(F.col("variety") != SPACING)), "word-scores")
    spacing = counts.filter(F.col("variety") == SPACING).select("word", "n").orderBy("word").toArrow()
    counts.unpersist()
    codes = np.array([int.from_bytes(w[1:], "big") for w in spacing.column(0).to_pylist()], np.uint32)

    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if("leads")).first()
    tokens, distinct = n_words + n_texts, distinct + (n_texts > 0)
    floor = np.log10(SMOOTHING / (tokens * 1.0 + SMOOTHING * (distinct + 1)))
    end_score = float(np.log10((n_texts + SMOOTHING) / SMOOTHING) + floor)

    varieties, sizes = _columns(words.groupBy("variety").agg(F.sum("n")))
    log_share = np.zeros(1 << 15)
    log_share[varieties] = np.log10(sizes + 1)
    log_share -= np.log10(n_words + len(varieties) + 1)
    often = words.filter(F.col("n") >= max(2, tokens * FREQUENT_SHARE)).select("key", "total", "score").orderBy("key")
    shared = spark.sparkContext.broadcast(((codes, spacing.column(1).to_numpy()), _columns(often), log_share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spaces, (keys, totals, log_chances), log_share = _model(shared)
        at = TaskContext.get().partitionId() << 33
        for batch in _slices(batches, 2, SCORE_BYTES):
            texts = [lowered(t.as_py()) for t in batch.column(2)]
            words = [t.split() for t in texts]
            ends = np.cumsum([0, *map(len, words)])
            upto = lambda values: np.concatenate([[0], np.cumsum(values)])[ends]
            text_of = np.repeat(np.arange(len(texts)), np.diff(ends))
            variety = batch.column(3).to_numpy()
            key = in_variety(variety[text_of], hashes_of([w for some in words for w in some]))
            found, known = np.zeros(len(key), np.int64), np.zeros(len(key), bool)
            if len(keys):
                found = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                known = keys[found] == key
            before, place = times_before(text_of, key), np.arange(len(key)) - ends[text_of]
            gain, used = np.zeros(len(key)), np.zeros(len(key))
            gain[known] = np.log10((totals[found[known]] + SMOOTHING) / SMOOTHING)
            log_chance = log_chances[found[known]].astype(float) + np.log10(ADAPTATION)
            used[known] = np.where(before[known] > 0, np.log10(before[known] + 10 ** log_chance), log_chance)
            codes, starts = codes_of([spacing_of(t) for t in texts])
            scores = np.diff(upto(used - np.log10(place + ADAPTATION))) + np.add.reduceat(np.log10(spaces.after_three(codes)), starts) + log_share[variety]
            # Each different word once, with the number of its occurrences.
            rare = np.flatnonzero(~known)
            both = key[rare].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + text_of[rare].astype(np.uint64)
            _, once, times = np.unique(both, return_index=True, return_counts=True)
            order = np.argsort(once)
            once, times = rare[once[order]], times[order]
            unmet = pa.StructArray.from_arrays([pa.array(key[once]), pa.array(times.astype(np.int32))], names=["key", "times"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(at, at + len(texts)), pa.int64()), batch.column(0), batch.column(1), pa.array(np.diff(ends) + 1, pa.int64()),
                 pa.array(np.diff(upto(known)), pa.int64()), pa.array(np.diff(upto(gain)), pa.float64()), pa.array(scores, pa.float64()),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(once, ends), pa.int32()), unmet)],
                names=["row", "doc_id", "held_out", "n_tokens", "hits", "gain", "score", "rare"])
            at += len(texts)

    id_type = docs.schema[id_col].dataType.simpleString()
    first = stored(rows.mapInArrow(run, f"row long, doc_id {id_type}, held_out boolean, n_tokens long, hits long, gain double, "
                                        "score double, rare array<struct<key: long, times: int>>"), "text-scores")
    log_chance = F.col("word_score") + float(np.log10(ADAPTATION))
    again = F.aggregate(F.sequence(F.lit(1), F.col("times") - 1), F.lit(0.0), lambda s, i: s + F.log10(i + F.pow(F.lit(10.0), log_chance)))
    met = (first.select("row", F.explode("rare").alias("word")).select("row", "word.*")
           .join(words.select("key", "total", F.col("score").alias("word_score")), "key")
           .groupBy(F.col("row").alias("met_row")).agg(
               F.sum(F.col("times") * F.log10((F.col("total") + SMOOTHING) / SMOOTHING)).alias("more"),
               F.sum(F.when(F.col("total") > 0, F.col("times")).otherwise(0)).alias("met"),
               F.sum(log_chance + F.when(F.col("times") > 1, again).otherwise(0.0)).alias("rest")))
    return first.join(met, F.col("row") == F.col("met_row"), "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("hits") + F.coalesce("met", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.lit(end_score) + F.lit(float(floor)) * (F.col("n_tokens") - 1) + F.col("gain") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, by the byte model and by the unigram baseline."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return scored(read_table(spark, data_dir, "documents"), held_out, variety_col="lang")
