"""Exact and near duplicates against brute force, with odd rows and tiny memory budgets."""

import hashlib
import random
import re
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from corvid.llm.exact_dedup import distinct_texts, duplicate_report, fold_equal, normalised
from corvid.llm.simhash import near_duplicate_groups, segment_counts, simhash, without_near_duplicates

# Texts made up for the tests.
ODD = [None, "", " ", "\n\t ", "a b", "a  b", " a b", "a b ", "a b", "é́", "long " * 30000, "long " * 30000 + "x", "a b"]


def spaced(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def table(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, group_size string")


def test_normalised_like_the_pattern():
    for text in ODD:
        assert normalised(text).decode() == spaced(text)


def test_report_matches_brute_force(spark):
    texts = ODD + ["copy"] * 300
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[spaced(t)].append(i)
    expected = {(i, ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in duplicate_report(table(spark, texts).repartition(5)).collect()} == expected


def test_distinct_texts_keeps_columns_and_empty_tables(spark):
    docs = table(spark, ODD).union(table(spark, ODD))
    out = distinct_texts(docs)
    assert out.schema == docs.schema
    assert out.count() == len({spaced(t) for t in ODD})
    assert distinct_texts(docs.limit(0)).count() == 0


def test_null_ids_come_last(spark):
    docs = spark.createDataFrame([(None, "x"), (7, "x"), (None, "y")], "doc_id long, text string")
    assert {tuple(r) for r in distinct_texts(docs).collect()} == {(7, "x"), (None, "y")}


def test_spilling_gives_the_same_rows():
    rng = random.Random(3)
    rows = [(i, f"text {rng.randrange(400)}", 1) for i in range(3000)]
    merge = lambda a, b: (min(a[0], b[0]), a[1], a[2] + b[2])
    records = lambda: ((xxhash.xxh3_64_intdigest(r[1]), r) for r in rows)
    large, small = (sorted(r for _, r in fold_equal(records(), 1, merge, budget)) for budget in (1 << 30, 2000))
    assert large == small and sum(r[2] for r in small) == 3000


def test_equal_hashes_do_not_merge_different_texts():
    rows = [(1, "a", 1), (2, "b", 1), (3, "a", 1)]
    merge = lambda a, b: (min(a[0], b[0]), a[1], a[2] + b[2])
    assert sorted(r for _, r in fold_equal(((5, r) for r in rows), 1, merge)) == [(1, "a", 2), (2, "b", 1)]


def test_segment_counts(spark):
    values = [0, -1, 1, -(1 << 63), 0x123456789ABCDEF]
    rows = spark.createDataFrame([(v,) for v in values], "fp long").select("fp", segment_counts(F.col("fp")).alias("n")).collect()
    for fp, n in rows:
        bits = fp % (1 << 64)
        assert [n >> i & 15 for i in range(0, 64, 4)] == [(bits >> i & 15).bit_count() for i in range(0, 64, 4)]


def groups_by_pairs(fps):
    names = list(range(len(fps)))
    for _ in fps:
        names = [min(names[j] for j in range(len(fps)) if (fps[i] ^ fps[j]) % (1 << 64) in NEAR or fps[i] == fps[j]) for i in range(len(fps))]
    return names


NEAR = {0, *(1 << i for i in range(64)), *(1 << i | 1 << j for i in range(64) for j in range(i))}


def test_near_groups_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(50)]
    base = [[rng.choice(words) for _ in range(rng.choice([1, 2, 3, 40, 400]))] for _ in range(25)]
    texts = [" ".join(b) for b in base]
    for b in base:
        for _ in range(3):
            changed = list(b)
            changed[rng.randrange(len(changed))] = "other"
            texts.append(" ".join(changed).upper())
    texts += [None, "", "  "]
    fps = [simhash(t) for t in texts]
    names = groups_by_pairs(fps)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(table(spark, texts)).collect()}
    assert found == {i: (format(fps[i] % (1 << 64), "016x"), names[i]) for i in range(len(texts))}
    kept = without_near_duplicates(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(names))
    assert near_duplicate_groups(table(spark, texts).limit(0)).count() == 0
