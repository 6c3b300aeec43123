"""Graph algorithms over an edge table, written as iterated joins and aggregates.

An undirected link table holds each link once as ``(lo, hi)`` with ``lo < hi``; repeats,
reverse copies and self-links are removed by ``undirected_links``. Iterative algorithms cut
their lineage with reliable checkpoints under the session's checkpoint directory, so a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import checkpoint_root


def undirected_links(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct undirected links ``(lo, hi)``, ``lo < hi``; self-links dropped."""
    return (edges.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
            .filter(F.col("lo") != F.col("hi")).distinct())


def both_directions(links: DataFrame) -> DataFrame:
    """Each undirected link as two directed rows ``(src, dst)``."""
    return (links.select(F.col("lo").alias("src"), F.col("hi").alias("dst"))
            .unionByName(links.select(F.col("hi").alias("src"), F.col("lo").alias("dst"))))


def degrees(links: DataFrame) -> DataFrame:
    """``(id, degree)``: number of distinct other ids linked to each id."""
    ends = links.select(F.col("lo").alias("id")).unionByName(links.select(F.col("hi").alias("id")))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def bfs_distances(links: DataFrame, source: int, max_rounds: int | None = None) -> DataFrame:
    """``(id, distance)`` for every id reachable from ``source`` over undirected links.

    Round ``d`` expands the ids first reached at distance ``d``. In an undirected graph their
    neighbours lie at distance ``d - 1``, ``d`` or ``d + 1``, so only the last two frontiers
    are excluded, not everything visited so far. Stops as soon as a round reaches no new id.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    adj = both_directions(links).checkpoint(eager=True)
    frontier = spark.createDataFrame([(int(source), 0)], "id long, distance int")
    previous = frontier.limit(0)
    rounds = [frontier]
    d = 0
    while max_rounds is None or d < max_rounds:
        reached = (frontier.join(adj, frontier["id"] == adj["src"])
                   .select(adj["dst"].alias("id")).distinct())
        seen = frontier.select("id").unionByName(previous.select("id"))
        new = (reached.join(seen, "id", "left_anti")
               .withColumn("distance", F.lit(d + 1).cast("int")).checkpoint(eager=True))
        if new.isEmpty():
            break
        previous, frontier = frontier, new
        rounds.append(new)
        d += 1
    out = rounds[0]
    for r in rounds[1:]:
        out = out.unionByName(r)
    return out


def connected_components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest id in each node's connected component.

    Each round lowers every label to the least label among its neighbours and then to the
    label of its label (pointer jumping), which shortens long chains; rounds continue until no
    label changes. ``nodes`` is a one-column table of ids, so isolated ids are included.
    """
    checkpoint_root(links.sparkSession)
    adj = both_directions(links).checkpoint(eager=True)
    labels = (nodes.select(F.col(nodes.columns[0]).alias("id")).distinct()
              .withColumn("label", F.col("id")).checkpoint(eager=True))
    while True:
        pushed = adj.join(labels, adj["src"] == labels["id"]).select(
            adj["dst"].alias("id"), labels["label"])
        hooked = labels.unionByName(pushed).groupBy("id").agg(F.min("label").alias("label"))
        # The label of each distinct label, one row per label: as components settle this table
        # shrinks to a few rows and adaptive execution broadcasts it, so the many nodes that
        # share the giant component's label are never shuffled onto one task.
        parent = hooked.select(F.col("id").alias("pid"), F.col("label").alias("plabel"))
        per_label = (hooked.select(F.col("label").alias("pid")).distinct()
                     .join(parent, "pid").withColumnRenamed("pid", "label"))
        jumped = (hooked.join(per_label, "label", "left")
                  .select("id", F.least("label", F.coalesce("plabel", "label")).alias("label")))
        new = jumped.checkpoint(eager=True)
        changed = (new.join(labels.withColumnRenamed("label", "old"), "id")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")


def pagerank(edges: DataFrame, src: str, dst: str, damping: float = 0.85, tol: float = 1e-10,
             block: int = 10) -> DataFrame:
    """``(id, pagerank)`` over directed links, repeats counted once, self-links dropped.

    The scores solve ``PR(v) = (1 - d) / N + d * (sum over in-links u->v of PR(u) / outdeg(u)
    + sum over nodes w without out-links of PR(w) / N)``. Since the mass of nodes without
    out-links is spread evenly, like the teleport term, the solution is proportional to that of
    ``x = (1 - d) / N + d * M x`` with that mass simply dropped; so rounds need no global sum
    and run as lazily chained join-and-aggregate steps. Every ``block`` rounds the vector is
    checkpointed (cutting lineage, so a lost executor recomputes at most one block), until in the
    last round no score has changed by more than ``tol`` of itself. The result is the vector
    divided by its total.

    Changes soon shrink by nearly the same ratio from round to round. What all further rounds would add is
    then the sum of a geometric series, which is added at once between blocks. This is only done where
    it leaves a smaller change than another round would, so the rounds still converge.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    links = (edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
             .filter(F.col("src") != F.col("dst")).distinct())
    nodes = (edges.select(F.col(src).alias("id")).unionByName(edges.select(F.col(dst).alias("id")))
             .distinct())
    out_deg = links.groupBy("src").agg(F.count(F.lit(1)).alias("out_deg"))
    # Each node also gets a weight-0 row to itself that carries its previous score, so a round
    # reads the vector once, every node stays present, and the plan grows linearly.
    weighted = (links.join(out_deg, "src")
                .select("src", "dst", (F.lit(1.0) / F.col("out_deg")).alias("w"), F.lit(False).alias("self"))
                .unionByName(nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"),
                                          F.lit(0.0).alias("w"), F.lit(True).alias("self")))
                # Dealt and sorted once; the rounds' joins take the links as they lie.
                .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src")
                .sortWithinPartitions("src").checkpoint(eager=True))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "id long, pagerank double")
    base = (1.0 - damping) / n
    unknown = F.lit(None).cast("double").alias("prev")
    state = nodes.select("id", F.lit(1.0 / n).alias("rank"), unknown).checkpoint(eager=True)
    last, former = F.col("rank") - F.col("prev"), F.col("prev") - F.col("earlier")
    while True:
        for _ in range(block):
            joined = weighted.join(state.select(F.col("id").alias("src"), "rank", "prev"), "src")
            sums = joined.groupBy("dst").agg(
                F.sum(F.when(~F.col("self"), F.col("rank") * F.col("w"))).alias("c"),
                F.max(F.when(F.col("self"), F.col("rank"))).alias("prev"),
                F.max(F.when(F.col("self"), F.col("prev"))).alias("earlier"))
            step = sums.select(F.col("dst").alias("id"),
                               (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
                               "prev", "earlier")
            state = step.drop("earlier")
        stepped = step.checkpoint(eager=True)
        change, total, ratio = stepped.agg(F.max(F.abs(last) / F.col("rank")), F.sum("rank"),
                                           F.try_divide(F.sum(last * former), F.sum(former * former))).first()
        state = stepped.drop("earlier")
        if change <= tol:
            break
        if ratio is not None and 0 < ratio < 1:
            off, size = stepped.agg(F.sum(F.abs(last - F.lit(ratio) * former)), F.sum(F.abs(last))).first()
            if off <= (1 - ratio) * size:
                # No score of the solution is below ``base``.
                state = stepped.select("id", F.greatest(F.lit(base), F.col("rank") + last * F.lit(ratio / (1 - ratio))).alias("rank"), unknown)
    return state.select("id", (F.col("rank") / F.lit(total)).alias("pagerank"))


def common_neighbour_counts(links: DataFrame) -> DataFrame:
    """``(lo, hi, common)`` for every link: ids other than the two linked to both.

    Triangles are listed with degree ordering: each link is directed from the endpoint of
    lower ``(degree, id)`` to the higher one, and wedges are formed only from a node's
    outgoing links. A node's out-degree is then at most ``sqrt(2m)``, so a node linked to
    everyone (which is last in the order) forms no wedges. Every triangle is found once and
    adds one to each of its three links; links in no triangle get 0.
    """
    deg = degrees(links)
    ranked = (links.join(deg.select(F.col("id").alias("lo"), F.col("degree").alias("dlo")), "lo")
              .join(deg.select(F.col("id").alias("hi"), F.col("degree").alias("dhi")), "hi"))
    lo_first = F.col("dlo") <= F.col("dhi")
    directed = ranked.select(
        F.when(lo_first, F.col("lo")).otherwise(F.col("hi")).alias("u"),
        F.when(lo_first, F.col("hi")).otherwise(F.col("lo")).alias("v"))
    a = directed.select(F.col("u"), F.col("v").alias("x"))
    b = directed.select(F.col("u"), F.col("v").alias("y"))
    wedges = a.join(b, "u").filter(F.col("x") < F.col("y"))
    closing = links.select(F.col("lo").alias("x"), F.col("hi").alias("y"))
    triangles = wedges.join(closing, ["x", "y"])
    sides = (triangles.select(F.least("u", "x").alias("lo"), F.greatest("u", "x").alias("hi"))
             .unionByName(triangles.select(F.least("u", "y").alias("lo"), F.greatest("u", "y").alias("hi")))
             .unionByName(triangles.select(F.col("x").alias("lo"), F.col("y").alias("hi"))))
    counts = sides.groupBy("lo", "hi").agg(F.count(F.lit(1)).alias("common"))
    return (links.join(counts, ["lo", "hi"], "left")
            .select("lo", "hi", F.coalesce("common", F.lit(0)).cast("long").alias("common")))
