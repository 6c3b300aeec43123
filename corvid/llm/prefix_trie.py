"""The trie of conversation beginnings: how many conversations share each first so many turns.

Turns are put in columns by position, eight to a block, each named by a digest of role and text.
``ROLLUP`` over the columns counts all beginnings within a block at once, and ``grouping_id`` tells
how many turns a beginning has. Longer conversations go on in further blocks; these are grouped by
the node that the block before ended in, so one statement serves blocks of any depth.

A node that only one conversation reaches has nothing below it but the rest of that conversation.
Sums over subtrees therefore only run over shared nodes: once more by ``ROLLUP``, from the deepest
shared block up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.session import checkpoint_root

WIDTH = 8
TURNS = [f"t{i}" for i in range(WIDTH)]
#: A node is named by its depth and two hashes, which add up over the blocks that lead to it.
NODE = ["depth", "a", "b"]
#: Ids of conversations that end in one node are gathered in groups of up to this many, a power of two.
IDS_AT_ONCE = 1024
#: Nodes with more than this share of all children are looked up by broadcast; there are at most as many.
BUSY_SHARE = 1000

BEGINNINGS_SQL = f"""
SELECT block, a, b, {", ".join(TURNS)}, {WIDTH} - bit_count(grouping_id()) AS n_here,
       count(*) AS n_convs, min(conv_id) AS conv_id
FROM {{blocks}} GROUP BY block, a, b, ROLLUP ({", ".join(TURNS)})
"""

SUBTREES_SQL = f"""
SELECT block, a, b, {", ".join(TURNS)}, {WIDTH} - bit_count(grouping_id()) AS n_here,
       sum(leaves) AS n_leaves, sum(saved) AS saved_tokens
FROM {{nodes}} GROUP BY block, a, b, ROLLUP ({", ".join(TURNS)})
"""


def _step(part: int, turns: list[Column]) -> Column:
    """What the turns of one block add to the hash ``part`` (0 or 1) of a node; null turns add nothing."""
    return F.xxhash64(F.lit(part), F.col("block"), *turns)


def _named(rolled: DataFrame, up: int = 0) -> list[Column]:
    """Columns of ``NODE`` for rolled-up rows, or for their parents if ``up`` is 1."""
    here = F.col("n_here") - up
    turns = [F.when(here > i, F.col(t)) for i, t in enumerate(TURNS)]
    hashes = [F.when(here == 0, F.col(h)).otherwise(F.col(h).bitwiseXOR(_step(i, turns))) for i, h in enumerate("ab")]
    return [(F.col("block") * WIDTH + here).alias("depth"), hashes[0].alias("a"), hashes[1].alias("b")]


def _real(rolled: DataFrame) -> DataFrame:
    """Without the beginnings that are longer than the conversation they come from."""
    return rolled.filter(reduce(lambda rest, i: F.when(F.col("n_here") == i + 1, F.col(TURNS[i]).isNotNull()).otherwise(rest),
                                range(WIDTH), F.lit(True)))


def turn_blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``(conv_id, block, a, b, t0 .. t7)``: every conversation's turns in columns, eight to a row.

    ``a`` and ``b`` name the node that the blocks before lead to. A conversation without turns has one
    row without values.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")), F.octet_length(text).cast("string"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = (turns.filter("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
              .select("conv_id", digest.alias("id"), (F.row_number().over(in_order) - 1).alias("at")))
    slots = [F.max(F.when(F.col("at") % WIDTH == i, F.col("id"))).alias(t) for i, t in enumerate(TURNS)]
    rows = placed.groupBy("conv_id", F.floor(F.col("at") / WIDTH).alias("block")).agg(*slots)
    every = conversations.select("conv_id").union(turns.select("conv_id")).filter("conv_id is not null").distinct()
    whole = every.join(rows, "conv_id", "left").withColumn("block", F.coalesce("block", F.lit(0).cast("long")))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    led = [F.coalesce(F.bit_xor(_step(i, [F.col(t) for t in TURNS])).over(before), F.lit(0).cast("long")).alias(h)
           for i, h in enumerate("ab")]
    return whole.select("conv_id", "block", *led, *TURNS)


def end_digests(blocks: DataFrame) -> DataFrame:
    """``NODE`` and ``ends_sha256`` for each node in which conversations end.

    The digest is that of the ids in ascending order, joined by commas. They are joined in groups of
    bounded size first; one task then passes a node's groups through the digest, holding one at a time.
    """
    last = blocks.withColumn("n_here", reduce(lambda n, t: n + F.col(t).isNotNull().cast("int"), TURNS, F.lit(0)))
    deepest = last.groupBy("conv_id").agg(F.max(F.struct("block", "a", "b", "n_here", *TURNS)).alias("end")).select("conv_id", "end.*")
    groups = (deepest.select(*_named(deepest), "conv_id", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("part"))
              .groupBy(*NODE, "part").agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()

        def done(found: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names=[*NODE, "ends_sha256"])

        for batch in batches:
            found = []
            for *name, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if name != node:
                    if node is not None:
                        found.append((*node, state.hexdigest()))
                    node, state = name, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            if found:
                yield done(found)
        if node is not None:
            yield done([(*node, state.hexdigest())])

    ordered = groups.repartition(*NODE).sortWithinPartitions(*NODE, "part")
    return ordered.select(*NODE, "ids").mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """``NODE``, ``n_leaves`` and ``saved_tokens`` over the subtrees of shared nodes.

    ``nodes`` has the shared nodes with their own ``leaves`` and ``saved``. The number of passes is
    that of the blocks which the longest shared beginning fills.
    """
    spark = nodes.sparkSession
    deepest = nodes.agg(F.max("block")).first()[0]
    sums, below = [], None
    for block in range(-1 if deepest is None else deepest, -1, -1):
        own = nodes.filter(F.col("block") == block)
        if below is not None:
            own = own.join(below, NODE, "left").withColumns({
                c: F.col(c) + F.coalesce(F.col(f"more_{c}"), F.lit(0)) for c in ("leaves", "saved")})
        own = own.select("block", F.col("from_a").alias("a"), F.col("from_b").alias("b"), *TURNS, "leaves", "saved")
        rolled = _real(spark.sql(SUBTREES_SQL, nodes=own))
        total = rolled.select(*_named(rolled), "n_here", "n_leaves", "saved_tokens").checkpoint()
        sums.append(total.filter("n_here > 0 or depth = 0").drop("n_here"))
        below = total.filter("n_here = 0").select(*NODE, F.col("n_leaves").alias("more_leaves"), F.col("saved_tokens").alias("more_saved"))
    return reduce(DataFrame.union, sums) if sums else nodes.select(*NODE, F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))


def _parent_ids(nodes: DataFrame, children: DataFrame, n_nodes: int) -> DataFrame:
    """``nodes`` with ``parent_conv_id``; parents of very many nodes are few and sent to every task."""
    up = {c: f"up_{c}" for c in NODE}
    parents = (nodes.select(*NODE, "conv_id").join(children, NODE)
               .select(*(F.col(c).alias(u) for c, u in up.items()), F.col("conv_id").alias("parent_conv_id"), "n_children"))
    busy = F.broadcast(parents.filter(F.col("n_children") * BUSY_SHARE > n_nodes).drop("n_children"))
    others = parents.filter(F.col("n_children") * BUSY_SHARE <= n_nodes).drop("n_children")
    keys = list(up.values())
    return nodes.join(busy, keys).unionByName(nodes.join(busy, keys, "left_anti").join(others, keys, "left"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one on.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name further ``conv_id`` values,
    without turns. Turns go by number, null first, then role and text; null roles and texts are empty.
    Rows with a null ``conv_id`` belong to no conversation. An empty table has no beginnings. Result:

    - ``conv_id``: smallest conversation with this beginning; ``parent_conv_id``: that of the beginning
      one turn shorter, null for the empty one; ``depth``: number of turns
    - ``n_convs``: conversations with this beginning; ``n_children``: beginnings one turn longer
    - ``n_leaves``: beginnings in the subtree that no conversation goes beyond
    - ``saved_tokens``: bytes of text in the subtree that are kept once instead of once per conversation
    - ``ends_sha256``: digest of the ids of conversations that end here, ascending, joined by commas
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    blocks = turn_blocks(turns, turns if conversations is None else conversations).checkpoint()
    rolled = _real(spark.sql(BEGINNINGS_SQL, blocks=blocks)).filter("n_here > 0 or block = 0")
    size = F.substring(F.coalesce(*reversed(TURNS)), 33, 20).cast("long")
    nodes = rolled.select(
        *_named(rolled), *(c.alias(f"up_{n}") for c, n in zip(_named(rolled, 1), NODE)), "block", F.col("a").alias("from_a"),
        F.col("b").alias("from_b"), *TURNS, "n_convs", "conv_id", F.coalesce(size, F.lit(0)).alias("size")).checkpoint()
    children = nodes.filter("depth > 0").groupBy(*(F.col(f"up_{c}").alias(c) for c in NODE)).agg(
        F.count(F.lit(1)).alias("n_children"), F.count(F.when(F.col("n_convs") == 1, 1)).alias("n_private")).checkpoint()
    counted = nodes.join(children, NODE, "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("n_children", "n_private")})
    shared = counted.filter("n_convs > 1 or depth = 0").withColumns({
        "leaves": F.col("n_private") + (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("size")})
    sums = subtree_sums(shared)
    linked = _parent_ids(nodes.select(*NODE, *(f"up_{c}" for c in NODE), "conv_id", "n_convs"), children.drop("n_private"), nodes.count())
    # A node of a single conversation leads to one end and saves nothing.
    return (linked.join(children.drop("n_private"), NODE, "left").join(sums, NODE, "left").join(end_digests(blocks), NODE, "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
                    F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
