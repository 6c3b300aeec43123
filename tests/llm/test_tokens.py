"""BPE and token files against the tokenizers library, and range-coder round trips."""

import cProfile
import pstats
import random
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from corvid.llm import token_files
from corvid.llm.bpe import BacktrackingBpe, encoded, round_trip, tokenizer_file
from corvid.llm.token_files import WordEncoder, compress, decompress, read_token_blocks, write_token_blocks

# Made up, to hold what tokenizers treat specially.
ODD = [None, "", "   ", "ΑΣ ΑΣΑ İstanbul ﬁ ẞ", "a\x1cb\x85c d", "é ́x", "don't we'll 12345", "日本語テキスト🙂👍🏽",
       "a<|endoftext|>b <|startoftext|>", "aaaa" * 200, "\x00\x01", "word " * 20000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(tokenizer_file())


def texts():
    rng = random.Random(1)
    return ODD + ["".join(rng.choice("aabcdeinorst 'éè1!\n") for _ in range(80)) for _ in range(500)]


def test_encoding_and_decoding_equal_the_library(library):
    bpe = BacktrackingBpe(tokenizer_file())
    for text in texts():
        want = library.encode(text or "", add_special_tokens=False).ids
        ids = bpe.encode(text)
        assert ids.tolist() == want
        assert bpe.decode(ids).decode() == library.decode(want, skip_special_tokens=False)
        assert bpe.decimals(ids).decode() == " ".join(map(str, want))


def test_characters_of_all_scripts_equal_the_library(library):
    rng = random.Random(3)
    bpe, encoder = BacktrackingBpe(tokenizer_file()), WordEncoder(tokenizer_file())
    known = [chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) not in ("Cs", "Cn", "Co")]
    latin = [chr(c) for c in range(33, 0x100)]
    made = [" ".join("".join(rng.choices(some, k=rng.randint(1, 6))) for _ in range(5)) for some in (known, latin) for _ in range(8000)]
    want = [e.ids for e in library.encode_batch(made, add_special_tokens=False)]
    assert [bpe.encode(t).tolist() for t in made] == want
    assert [ids.tolist() for ids in encoder.encode(made)] == want


def test_tables_of_ids(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts())], "doc_id long, text string, ids string")
    got = {r.doc_id: r.ids for r in encoded(docs, tokenizer_file()).collect()}
    assert got == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts())}
    assert round_trip(docs.limit(0), tokenizer_file()).count() == 0


def test_new_words_of_known_pieces_cost_no_calls_of_their_own(library):
    encoder = WordEncoder(tokenizer_file())
    pieces = [a + b for a in "abcdefghij" for b in "aeiouäéßxz"]
    encoder.encode([" ".join([*pieces, "-"])])
    text = " ".join(f"{a}-{b}" for a in pieces for b in pieces)
    with cProfile.Profile() as calls:
        ids = encoder.encode([text])
    assert ids[0].tolist() == library.encode(text, add_special_tokens=False).ids
    assert pstats.Stats(calls).total_calls < 1000


def test_texts_are_sliced_by_size_in_order(monkeypatch):
    monkeypatch.setattr(token_files, "SLICE_BYTES", 50)
    texts = pa.array(["", "ab " * 30, "", "c" * 50, "d", "", "e" * 49, "f", ""])
    batch = pa.record_batch([texts], names=["text"])
    slices = [s.column(0).to_pylist() for s in token_files._slices(batch, texts)]
    assert slices == [[""], ["ab " * 30], ["", "c" * 50], ["d", "", "e" * 49], ["f", ""]]


@pytest.mark.parametrize("ids", [[5], [0] * 3000, list(range(700)) * 20, np.random.default_rng(1).integers(0, 1000, 9000)])
def test_range_coder_round_trip(ids):
    ids = np.array(ids)
    assert (decompress(compress(ids, 1000), len(ids), 1000) == ids).all()


def test_repeating_ids_compress():
    ids = np.tile(np.random.default_rng(2).integers(0, 1000, 500), 100)
    assert len(compress(ids, 1000)) < len(ids) / 4


def test_files_hold_all_documents_in_order(spark, library, scratch):
    rows = [(i * 7 % 512, t) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    write_token_blocks(docs, f"{scratch}/blocks", tokenizer_file(), block_ids=5000)
    got = sorted(tuple(r) for r in read_token_blocks(spark, f"{scratch}/blocks", library.get_vocab_size()).collect())
    at, want = 0, []
    for i, t in sorted(rows, key=lambda r: r[0]):
        ids = np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        want.append((i, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert got == want


def test_empty_table_writes_readable_files(spark, library, scratch):
    write_token_blocks(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", tokenizer_file())
    assert read_token_blocks(spark, f"{scratch}/none", library.get_vocab_size()).count() == 0
