"""Near-duplicate groups by shared shingles against a comparison of all pairs."""

import random

import pytest

from corvid.llm.minhash import near_duplicate_groups


def expected(rows, size, percent):
    """``{(id, text): (number of shingles, smallest linked id)}`` by comparing every pair."""
    def shingles(text):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = lambda i: min((r[0] for r, g in zip(rows, group) if g == group[i] and r[0] is not None), default=None)
    return sorted(((i, len(s), smallest(at)) for at, ((i, _), s) in enumerate(zip(rows, sets))), key=repr)


def edited(draw, words, changes):
    """The words with some of them replaced, from few enough others that edits meet."""
    out = list(words)
    for at in draw.sample(range(len(out)), changes):
        out[at] = draw.choice("pqrst")
    return " ".join(out)


def many_copies():
    """Copies of three texts with few to many edits, copies of these copies, and one passage in all of them."""
    draw = random.Random(11)
    rows = []
    for base in range(3):
        words = [f"w{draw.randrange(500)}" for _ in range(120 + 30 * base)] + [f"common{i}" for i in range(40)]
        firsts = [edited(draw, words, draw.randint(0, 14)) for _ in range(45)]
        rows += firsts + [edited(draw, draw.choice(firsts).split(), draw.randint(1, 6)) for _ in range(45)]
    rows += rows[::7] + [" ".join(f"v{draw.randrange(500)}" for _ in range(draw.randint(1, 80))) for _ in range(40)]
    draw.shuffle(rows)
    return list(enumerate(rows))


# Texts are made up. The odd rows hold nulls, blanks, repeats, a repeated id, short texts and a very long one.
@pytest.mark.parametrize("rows, size, percent", [
    ([], 5, 80), (many_copies(), 4, 80), (many_copies(), 5, 60),
    ([(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  two"), (5, "one two"), (6, "a b c d e f"), (None, "a b c d e f"),
      (None, "alone here"), (7, "b c"), (7, "x y z"), (8, "long " * 100_000), (9, "long " * 5), (10, "É é"), (11, "é é")], 5, 80)],
    ids=["empty", "copies", "lower limit", "odd"])
def test_groups(spark, rows, size, percent):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicate_groups(docs, shingle_words=size, min_percent=percent).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=repr) == expected(rows, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
