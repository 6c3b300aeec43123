"""BPE encoding by backtracking over longest token matches, and table-driven decoding.

An Aho-Corasick automaton over the vocabulary gives, for every position of a piece, the longest
token that ends there. The encoder takes these from the end of the piece to its start. A token is
accepted only if it may stand before the one after it, that is if merging the two tokens' texts
gives back exactly these two tokens; otherwise the next shorter token is tried, and a position
from which no token leads on is marked and not entered again. Exactly one chain of compatible
tokens exists, and it is what applying the merges in order gives.

Texts are cut at white space, which no token crosses, and each word's ids are remembered, so the
frequent words of a corpus are encoded once per task.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from corvid.tables import read_table

#: Words remembered per task before the memory starts anew; results do not depend on it.
REMEMBERED_WORDS = 600_000
END_MARK = " "
#: Words without apostrophes and angle brackets, which may begin shortened forms and special tokens.
PLAIN_WORD = re.compile("[!-&(-;=?-~À-ÖØ-öø-ÿ]+")


def byte_letters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class RaggedTable:
    """Byte strings by number: one blob and an offset table."""

    def __init__(self, entries: list[bytes]):
        self.lengths = np.array([len(e) for e in entries], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.blob = np.frombuffer(b"".join(entries), np.uint8)

    def joined(self, ids: np.ndarray) -> bytes:
        """The entries of ``ids``, one after the other."""
        parts = []
        for at in range(0, len(ids), 1 << 18):
            some = ids[at:at + (1 << 18)]
            lengths = self.lengths[some]
            ends = np.cumsum(lengths)
            index = np.arange(ends[-1]) + np.repeat(self.starts[some] - ends + lengths, lengths)
            parts.append(self.blob[index].tobytes())
        return b"".join(parts)


class BacktrackingBpe:
    """Encoder and decoder for a byte-level BPE vocabulary whose words end in a suffix mark."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        plain = lambda t: t[:-len(suffix)] + END_MARK if t.endswith(suffix) else t
        self.ids = {plain(t): i for t, i in model["vocab"].items()}
        rank = {}
        self.merged: dict[tuple[int, int], tuple[int, int]] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for n, (a, b) in enumerate(model["merges"]):
            left, right, whole = self.ids[plain(a)], self.ids[plain(b)], self.ids[plain(a + b)]
            self.merged[left, right] = n, whole
            self.halves.setdefault(whole, (left, right))
            rank.setdefault(whole, n)
        self.rank = rank
        # What counts as a letter depends on the version of Unicode, so the vocabulary's own library cuts rarer scripts.
        library = Tokenizer.from_str(tokenizer_json)
        self.normalize, self.cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = str.maketrans({i: c for i, c in enumerate(byte_letters())})
        self.automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.automaton.add_word(text, (i, len(text)))
        self.automaton.make_automaton()
        self.shorter = {}
        for text, i in self.ids.items():
            tails = (text[k:] for k in range(1, len(text)))
            self.shorter[i] = next(((self.ids[t], len(t)) for t in tails if t in self.ids), None)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[bytes, bytes] = {}
        names = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.special_ids = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = regex.compile("|".join(map(regex.escape, self.specials))) if self.specials else None
        self.special_bytes = [s.encode() for s in self.specials]
        order = range(max(names) + 1)
        self.texts = RaggedTable([(names.get(i, "") + " ").encode() for i in order])
        self.numbers = RaggedTable([b"%d " % i for i in order])

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined texts of two tokens in order ends with these two tokens.

        Undo the later-made token again and again, and look at the two tokens that meet at the
        border: had they a merge of their own that comes before the last one undone, it would
        have crossed the border first.
        """
        pair = left, right
        rank, halves, merged = self.rank, self.halves, self.merged
        # made: the turn at which the border tokens would go on to merge away from the border.
        made_left = made_right = len(merged)
        while True:
            found = merged.get((left, right))
            # At equal turns the merge further left in the text happens first.
            if found and found[0] < made_left and found[0] <= made_right:
                self.pairs[pair] = False
                return False
            a, b = rank.get(left, -1), rank.get(right, -1)
            if a < 0 and b < 0:
                self.pairs[pair] = True
                return True
            if a > b or (a == b and a >= 0):
                made_left, left = a, halves[left][1]
            else:
                made_right, right = b, halves[right][0]

    def piece(self, text: str) -> list[int]:
        """Ids of one piece, given in byte letters with the end mark."""
        whole = self.ids.get(text)
        if whole is not None:
            return [whole]
        # Matches that end together come longest first, so reversed, the longest is set last.
        longest = dict(reversed([*self.automaton.iter(text)]))
        chain: list[tuple[int, int]] = []
        pairs, shorter = self.pairs, self.shorter
        dead = set()
        at = len(text)
        token = longest[at - 1]
        while at:
            while token and (at - token[1] in dead or (chain and not (
                    pairs[key] if (key := (token[0], chain[-1][0])) in pairs else self.compatible(*key)))):
                token = shorter[token[0]]
            if token:
                chain.append(token)
                at -= token[1]
                token = longest[at - 1] if at else None
            else:
                dead.add(at)
                last = chain.pop()
                at += last[1]
                token = shorter[last[0]]
        return [t[0] for t in reversed(chain)]

    def _plain_word(self, text: str) -> list[int]:
        plain = text.isascii()
        if plain and text.isalpha():
            return self.piece(text.lower() + END_MARK)
        if plain or PLAIN_WORD.fullmatch(text):
            pieces = [p if p.isascii() and p.isprintable() else p.encode().decode("latin-1").translate(self.letters)
                      for p in self.split.findall(text.lower())]
        else:
            pieces = [p for p, _ in self.cut(self.normalize(text))]
        return [i for piece in pieces for i in self.piece(piece + END_MARK)]

    def word(self, raw: bytes) -> bytes:
        """Ids of a stretch without white space, as little-endian unsigned 32-bit integers."""
        known = self.words.get(raw)
        if known is None:
            if len(self.words) >= REMEMBERED_WORDS:
                self.words.clear()
                self.pairs.clear()
            known = array("I", self._plain_word(raw.decode("utf-8", "replace"))).tobytes()
            self.words[raw] = known
        return known

    def forget(self) -> None:
        """Free the remembered words. Workers outlive their tasks, and most words are rare ones."""
        self.words.clear()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; null is empty. The vocabulary's special strings keep their own ids."""
        raw = (text or "").encode("utf-8", "surrogatepass")
        if any(s in raw for s in self.special_bytes):
            parts, at = [], 0
            for m in self.special.finditer(text):
                parts += [self._encode(text[at:m.start()].encode("utf-8", "surrogatepass")),
                          np.array([self.special_ids[m[0]]], "<u4").tobytes()]
                at = m.end()
            ids = b"".join([*parts, self._encode(text[at:].encode("utf-8", "surrogatepass"))])
        else:
            ids = self._encode(raw)
        return np.frombuffer(ids, "<u4")

    def _encode(self, raw: bytes) -> bytes:
        words = raw.split()
        found = list(map(self.words.get, words))
        if None in found:
            found = [self.word(w) if f is None else f for w, f in zip(words, found)]
        return b"".join(found)

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of the ids: the tokens as the vocabulary writes them, one space between."""
        return self.texts.joined(ids)[:-1]

    def decimals(self, ids: np.ndarray) -> bytes:
        """The ids in decimal, one space between."""
        return self.numbers.joined(ids)[:-1]


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> BacktrackingBpe:
    return BacktrackingBpe(tokenizer_json)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Contents of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encoded(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)``: the token ids of every whole text; null and empty texts have none.

    Ids of ``docs`` may be null or repeat; each row gives one row. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(shared.value)
        for batch in batches:
            ids = [bpe.encode(t.as_py()) for t in batch.column(1)]
            ends = np.cumsum([0, *map(len, ids)])
            flat = pa.array(np.concatenate([np.empty(0, "<u4"), *ids]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)], names=["doc_id", "ids"])
        bpe.forget()

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {id_type}, ids array<int>")


def round_trip(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: digests of the ids and of their decoding.

    Encoding and decoding happen in one pass over the texts, so no token leaves its task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(shared.value)
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py())
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(bpe.decimals(ids)).hexdigest())
                of_text.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        bpe.forget()

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return round_trip(read_table(spark, data_dir, "documents"), tokenizer_file())
