"""Quality scores, quality rules and byte-model probabilities on small made-up corpora."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.llm import ppm, pu_quality, quality_rules

CLEAN = "the quick brown fox jumps over lazy dogs while many other animals sleep under old green trees near quiet rivers".split()
ODD = [None, "", " \n", "x", "### " * 4000, "word " * 20000, "é" * 500]


def corpus(spark, n=240):
    """Made-up documents: every fourth is full of signs and capitals; then the odd texts."""
    rng = random.Random(2)
    texts = []
    for i in range(n):
        words = [rng.choice(CLEAN) for _ in range(120)]
        texts.append(" ".join(w.upper() + "$$$" for w in words) if i % 4 == 0 else " ".join(words) + ".")
    texts += ODD
    return texts, spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")


def test_classifier_separates_held_out_documents(spark):
    texts, docs = corpus(spark)
    trusted = spark.createDataFrame([(i,) for i in range(240) if i % 4 and i % 3 == 0], "doc_id long")
    rows = pu_quality.scored(docs, trusted, pu_quality.fold("doc_id", 5) == 0).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 240]
    good, bad = ([r.score for r in held if bool(r.doc_id % 4) == g] for g in (True, False))
    assert min(good) > max(bad)
    assert all(r.predicted == (r.score >= 0.3) for r in rows)


def test_classifier_without_anything_to_learn(spark):
    _, docs = corpus(spark, 0)
    nobody = spark.createDataFrame([], "doc_id long")
    assert {r.score for r in pu_quality.scored(docs, nobody, F.lit(False)).collect()} == {0.5}
    assert pu_quality.scored(docs.limit(0), nobody, F.lit(False)).count() == 0


def test_prior_is_near_the_true_share():
    rng = np.random.default_rng(1)
    good, mixed = rng.normal(3, 1, 5000), np.concatenate([rng.normal(3, 1, 3500), rng.normal(-3, 1, 1500)])
    assert abs(pu_quality.estimated_prior(good, mixed) - 0.7) < 0.05


def expected_rules(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_rules_match_brute_force(spark):
    texts, docs = corpus(spark)
    texts += ["a b c\na b c\n\n a b c\n" + "z " * 60, "x y x y x y", "one two three four one two three"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("rules", F.lit(1))
    trusted = spark.createDataFrame([(i,) for i in range(240) if i % 4], "id long")
    for row in quality_rules.judged(docs, trusted).select("doc.doc_id", "rules.*").collect():
        want = expected_rules(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (row.base_failed and row.kept)
    clean = [i for i in range(240) if i % 4 and 2 * expected_rules(texts[i])[4] <= 120]
    kept = {r.doc_id for r in quality_rules.passing(docs, trusted).collect()}
    assert kept == set(clean)
    assert quality_rules.passing(docs, trusted).schema == docs.schema
    assert quality_rules.passing(docs.limit(0), trusted).count() == 0


def test_ratio_reads_all_of_each_word(spark):
    # Made-up junk: signs at the start or in the middle of words that end like clean ones.
    texts, _ = corpus(spark)
    rng = random.Random(3)
    junk = [" ".join("$$$" + w if i % 2 else w[:1] + "$$$" + w[1:] for w in rng.choices([c for c in CLEAN if len(c) > 3], k=120)) for i in range(40)]
    clean = [t for i, t in enumerate(texts[:240]) if i % 4]
    docs = spark.createDataFrame(list(enumerate(clean + junk)), "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(len(clean))], "id long")
    rules = {r.doc_id: r for r in quality_rules.judged(docs, trusted).select("doc.doc_id", "rules.*").collect()}
    assert all(rules[i].ratio >= quality_rules.MIN_RATIO for i in range(len(clean)))
    assert all(rules[i].ratio < quality_rules.MIN_RATIO for i in range(len(clean), len(rules)))


def test_grams_are_all_runs_of_three_characters(spark):
    text = "a bc\tdef ghijk 🙂xyz é\n"
    got = spark.createDataFrame([(text,)], "text string").select(quality_rules.grams_of(F.col("text"))).first()[0]
    assert got == ["a", "bc", "def", "ghi", "hij", "ijk", "🙂xy", "xyz", "é"]


def test_byte_predictions_are_distributions():
    texts = [ppm.lowered(t) for t in ["abracadabra abracadabra", "cad bra"] * 5]
    codes = np.unique(ppm.codes_of(texts)[0], return_counts=True)
    short = Counter()
    for code, n in zip(*codes):
        short[int(code) & 0xFFFFFF] += int(n)
    model = ppm.ByteModel(np.array(list(short)), np.array(list(short.values())), codes[0].astype(np.int64), codes[1])
    assert np.allclose((10.0 ** model.table).sum(1), 1, atol=1e-3)


def test_baseline_matches_the_formula(spark):
    texts, docs = corpus(spark, 60)
    held_out = F.col("doc_id") % 10 == 0
    tokens = lambda t: re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) + [None]
    counts = Counter(w for i, t in enumerate(texts) if i % 10 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    rows = ppm.scored(docs, held_out).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own))
        assert math.isfinite(r.score) and r.score < 0


def test_model_prefers_text_like_its_training(spark):
    _, docs = corpus(spark, 60)
    extra = spark.createDataFrame([(1000, " ".join(CLEAN)), (1010, " ".join(w[::-1] for w in CLEAN))], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in ppm.scored(docs.select("doc_id", "text").union(extra), F.col("doc_id") % 10 == 0).collect()}
    assert scores[1000] > scores[1010] + 10


def test_small_varieties_have_word_counts_of_their_own(spark):
    # Made-up languages; the small one has under a hundredth of all words.
    rng = random.Random(4)
    small = [w[::-1] + "o" for w in CLEAN]
    rows = [(10 * i + 1, " ".join(rng.choices(CLEAN, k=120)), "large") for i in range(400)]
    rows += [(10 * i + 2, " ".join(rng.choices(small, k=120)), "small") for i in range(3)] + [(0, " ".join(small), "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    apart, together = (ppm.scored(docs, F.col("doc_id") == 0, variety_col=v).filter("held_out").first() for v in ("lang", None))
    assert apart.score > together.score + len(small)
    assert apart.base_score == pytest.approx(together.base_score)


def chance_by_contexts(word, variety, counts):
    """Log10 probability of a word by escapes from context to context, worked out byte by byte."""
    result = 0.0
    whole = word + ppm.EDGE
    for d in range(len(whole)):
        past = ppm.EDGE * 3 + whole[:d]
        levels = [(k, lambda v, padded, i, k=k: padded[i:i + 3][3 - k:] == past[len(past) - k:]) for k in range(4)]
        seen = [Counter() for _ in range(6)]
        for (other, v), n in counts.items():
            padded = ppm.EDGE * 3 + other + ppm.EDGE
            for i in range(len(other) + 1):
                for k, fits in levels:
                    if fits(v, padded, i):
                        seen[k][padded[i + 3]] += n
            if d < ppm.REACH and (other + ppm.EDGE)[:d] == whole[:d] and d <= len(other):
                seen[4][(other + ppm.EDGE)[d]] += n
                if v == variety:
                    seen[5][(other + ppm.EDGE)[d]] += n
        chances = [1 / 256] * 256
        for level in seen:
            level = +level
            if level:
                total, rest = sum(level.values()) + len(level), 1 - sum(chances[b] for b in level)
                chances = [level[b] / total if b in level else len(level) / total * chances[b] / rest for b in range(256)]
        result += math.log10(chances[whole[d]])
    return result


@pytest.mark.parametrize("task_bytes", [1 << 25, 60])
def test_every_word_is_scored_through_its_contexts(spark, monkeypatch, task_bytes):
    # The second size cuts the words into many ranges, whose borders lie within words that begin alike.
    monkeypatch.setattr(ppm, "TASK_BYTES", task_bytes)
    texts = [("the then them they there theme the the", 1, False), ("thermal thesis other others mother", 1, False),
             ("les lettres theme themes le la the", 2, False), ("them lesson thex zebra " + "ab" * 30, 2, True),
             ("ab" * 30 + " " + "ab" * 20 + "c abba é éé", 2, False)]
    docs = spark.createDataFrame(texts, "text string, variety short, held_out boolean")
    size = sum(len(t) for t, _, _ in texts)
    words = (ppm.word_counts(docs).repartitionByRange(1 + size // task_bytes, "word").withColumn("part", F.spark_partition_id())
             .filter(F.col("variety") != ppm.SPACING).cache())
    assert words.select("part").distinct().count() > 1 or task_bytes > 60
    counts, every = Counter(), set()
    for text, variety, held_out in texts:
        for word in text.encode().split():
            every.add((word, variety))
            counts[word, variety] += not held_out
    got = {r.key: r for r in ppm.word_scores(words).collect()}
    assert len(got) == len(every)
    for word, variety in every:
        row = got[int(ppm.in_variety(np.array([variety]), ppm.hashes_of([word]))[0])]
        assert row.score == pytest.approx(chance_by_contexts(word, variety, counts), rel=1e-4), word
        assert (row.n, row.total) == (counts[word, variety], counts[word, 1] + counts[word, 2])
    assert sum(r.leads for r in got.values()) == len({w for (w, _), n in counts.items() if n})
    words.unpersist()


def test_nothing_to_learn_from(spark):
    _, docs = corpus(spark, 0)
    assert all(math.isfinite(r.score) for r in ppm.scored(docs, F.lit(True)).collect())
    assert ppm.scored(docs.limit(0), F.lit(False)).count() == 0


@pytest.mark.parametrize("n_trusted", [0, 3])
def test_few_trusted_texts_reject_nothing_good(spark, n_trusted):
    """Clean texts made up from different words all pass, whether or not any like them is trusted."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghijklmnoprstuvwy", k=draw.randint(2, 9))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, " ".join(draw.sample(words[i * 20:i * 20 + 1500], 80))) for i in range(60)], "doc_id long, text string")
    trusted = docs.filter(F.col("doc_id") < n_trusted).select("doc_id")
    assert quality_rules.passing(docs, trusted).count() == 60
