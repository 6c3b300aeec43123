"""The trie of conversation beginnings against a dictionary of all beginnings."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from corvid.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def expected(rows, ids=()):
    talks = {c: [] for c in [*ids, *(r[0] for r in rows)] if c is not None}
    for c, turn, role, text in rows:
        if c is not None:
            talks[c].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(turns)] for c, turns in talks.items()}
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for c, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children.update(node[:-1] for node in members if node)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
    return Counter((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node],
                    saved[node], hashlib.sha256(ends(node).encode()).hexdigest()) for node, convs in members.items())


def talk(conv_id, words, role="user"):
    return [(conv_id, i, role, w) for i, w in enumerate(words)]


def random_talks():
    draw = random.Random(5)
    return [row for c in range(60) for row in talk(c, draw.choices("ab", k=draw.randint(0, 5)))]


# Made-up turns. Long ones share beginnings over several blocks of columns; the last case has odd rows.
@pytest.mark.parametrize("rows, ids", [
    ([], []), (random_talks(), range(70)),
    (talk(1, "x" * 40) + talk(2, "x" * 40) + talk(3, "x" * 24) + talk(4, "x" * 23 + "é" * 9) + talk(5, "x" * 8) + talk(7, "y" * 8), [6]),
    ([(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, "", ""), (2, 3, "user", "a"), (2, 3, "assistant", "a"),
      (None, 0, "user", "a"), (-7, 0, "user", "a"), (3, 0, "usera", ""), (4, 0, "user", "a" * 100_000)], [9])], ids=["empty", "random", "long", "odd"])
def test_every_beginning(spark, rows, ids):
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert Counter(tuple(r) for r in found.collect()) == expected(rows, ids)


def test_many_ids_in_one_node(spark):
    ids = range(-1500, 3000)
    row = prefix_trie(spark.createDataFrame([(i, 0, "user", "hello") for i in ids], SCHEMA)).filter("depth = 1").first()
    assert row.ends_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert (row.n_convs, row.saved_tokens) == (4500, 4499 * 5)
