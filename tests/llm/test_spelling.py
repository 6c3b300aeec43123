"""Near words and usual forms against a comparison of all pairs."""

import random

import pytest

from corvid.llm.spelling import letter_runs, near_words, spelling_forms


def is_near(a, b):
    """Whether one inserted, deleted or replaced character parts the two."""
    a, b = sorted((a, b), key=len, reverse=True)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and len(a) - len(b) < 2 and a[same + 1:] == b[same + (len(a) == len(b)):]


def all_near(words):
    return {(a, b) for a in words for b in words if is_near(a, b)}


def random_words(letters, n):
    draw = random.Random(n)
    return {"".join(draw.choices(letters, k=draw.randint(7, 10))) for _ in range(n)}


@pytest.mark.parametrize("words", [
    random_words("ab", 150), random_words("abcdé", 300), {"x" * 7}, {"x" * n for n in range(7, 20)},
    {"x" * 3000, "x" * 3001, "x" * 2999 + "y", "y" + "x" * 2999, "xy" * 1500},
    {"aaaaaaa", "aaaaaab", "baaaaaa", "aaaaaaaa", "aaabaaaa", "ÿaaaaaa"}], ids=lambda w: str(len(w)))
def test_pairs(spark, words):
    found = [tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in sorted(words)], "word string")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == all_near(words)


def test_forms(spark):
    # Made up: a word, its misspellings, and misspellings of those; two forms tie for "planets".
    counts = {"received": 1000, "recieved": 3, "receivedd": 100, "receiveddd": 10, "receiveddde": 2, "planet": 500,
              "planets": 2, "planetz": 40, "planeta": 40, "alonesome": 5, "rareword": 1}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 3
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_forms(spark.createDataFrame(rows, "word string")).collect()}
    assert got == {
        "received": (None, "received", 1000, 1, None), "recieved": (None, "recieved", 3, 0, None),
        "receivedd": ("received", "received", 100, 2, 1000), "receiveddd": ("receivedd", "received", 10, 2, 100),
        "receiveddde": (None, "receiveddde", 2, 1, None), "planets": ("planeta", "planeta", 2, 2, 40),
        "planetz": (None, "planetz", 40, 2, None), "planeta": (None, "planeta", 40, 2, None), "alonesome": (None, "alonesome", 5, 0, None)}


def test_runs_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "Éclairs, éCLAIRS; short x_longerword9 "), (2, None), (None, "LONGWORD"), (3, "")],
                                 "doc_id long, text string")
    assert sorted(((r.doc_id or 0), r.word) for r in letter_runs(docs).collect()) == [
        (0, "longword"), (1, "longerword"), (1, "Éclairs"), (1, "éclairs")]
    assert spelling_forms(letter_runs(docs.limit(0))).count() == 0
