"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every document draws an exponential key whose rate is its quality weight; within a source, the
documents with the smallest keys form a weighted sample without replacement. A source whose
target exceeds its size is first taken whole, as often as it fits, and only the rest is filled
in key order up to the remaining word budget.

The prefix sums are found without sorting a source in one task: words are summed per source and
key range, the range in which the budget ends is located from those sums, and only its documents
are ranked. The outcome is one cut-off key per source, which each document compares with its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.llm.words import WORD, free_name, whole_text
from corvid.session import checkpoint_root
from corvid.tables import read_table

#: Weights of the sources in code-point order of their names, repeated as needed.
SOURCE_WEIGHTS = (5, 2, 1)
#: The mix holds this share of all words; no source is taken more than MAX_EPOCHS times.
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2.0
KEY_RANGES = 4096
JOIN_SLOTS = 64
MARKUP = r"[#*$%&|<>{}!]"


def quality_weight(text: Column, size: Column) -> Column:
    """Between 0 and 1: the more markup signs a text has for its words, the lower."""
    return size / (size + F.regexp_count(text, F.lit(MARKUP)) + F.lit(1.0))


def measured(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """``(doc, source, size, key_range, key)``; ``doc`` holds the whole row."""
    text = whole_text(text_col)
    hashed = F.xxhash64(F.col(id_col), text)
    uniform = (F.shiftrightunsigned(hashed, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    sized = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"), uniform.alias("u"),
                        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), text.alias("text"))
    keyed = sized.withColumn("key", -F.log("u") / F.greatest(quality_weight(F.col("text"), F.col("size")), F.lit(1e-3)))
    spread = F.floor((F.lit(1.0) - F.exp(-F.col("key"))) * KEY_RANGES).cast("int")
    return keyed.select("doc", "source", "size", spread.alias("key_range"), "key")


def source_targets(sizes: DataFrame, weights: Sequence[int] = SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to the table ``(source, source_size)`` of one row per source.

    Targets are in proportion to the weights, but stop at ``max_epochs`` times the source's size,
    and what exceeds that is shared again by weight. In order of size by weight the sources at
    their limit come first; the level of the others is the largest one any split point gives.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
    limit = F.lit(max_epochs) * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.lit(total_share) * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    leveled = weighted.withColumn("level", level)
    return leveled.select("source", "source_size", F.least(limit, F.col("weight") * F.max("level").over(everything)).alias("target"))


def source_plan(rows: DataFrame, weights: Sequence[int] = SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE,
                max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Per source: its size, target, number of whole epochs, and where the last, partial one ends.

    A document belongs to the partial epoch when ``(key_range, key)`` is at most
    ``(last_range, last_key)``. The cut lies where the words taken come closest to the budget.
    """
    sums = rows.groupBy("source", "key_range").agg(F.sum("size").alias("words"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, total_share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    plan = targets.withColumn("epochs", epochs).withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    running = Window.partitionBy("s").orderBy("key_range")
    ranged = sums.select(F.col("source").alias("s"), "key_range", "words").withColumn("until", F.sum("words").over(running))
    # The first range whose end lies beyond the budget is the one to look into.
    last = (ranged.join(plan, F.col("s").eqNullSafe(F.col("source"))).filter("until > budget")
            .groupBy("source").agg(F.min(F.struct("key_range", (F.col("until") - F.col("words")).alias("before"), "budget")).alias("cut"))
            .select(F.col("source").alias("s"), "cut.*").withColumnRenamed("key_range", "last_range"))
    inside = rows.select("source", "key_range", "key", "size").join(
        last, F.col("source").eqNullSafe(F.col("s")) & (F.col("key_range") == F.col("last_range")))
    ranked = inside.withColumn("until", F.col("before") + F.sum("size").over(Window.partitionBy("s").orderBy("key")))
    keys = (ranked.filter(F.col("until") - F.col("size") / 2 <= F.col("budget")).groupBy("s").agg(F.max("key").alias("last_key")))
    cuts = last.select(F.col("s").alias("cut_source"), "last_range").join(
        keys, F.col("cut_source").eqNullSafe(F.col("s")), "left").select("cut_source", "last_range", "last_key")
    return (plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
            .select(F.col("source").alias("plan_source"), "source_size", "target", "epochs", "last_range", "last_key"))


def with_epochs(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``times``, how often the mix takes the row."""
    partial = (F.col("key_range") < F.col("last_range")) | (
        (F.col("key_range") == F.col("last_range")) & (F.col("key") <= F.col("last_key")))
    # A source may hold most rows, so its one line of the plan is repeated for each of several join keys.
    repeated = plan.withColumn("plan_slot", F.explode(F.sequence(F.lit(0), F.lit(JOIN_SLOTS - 1))))
    spread = rows.withColumn("slot", F.pmod(F.xxhash64("key"), F.lit(JOIN_SLOTS)).cast("int"))
    return (spread.join(repeated, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("slot") == F.col("plan_slot")))
            .withColumn("times", F.col("epochs") + F.when(partial, 1).otherwise(0)))


def mix_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               **shares) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: how many words of each row the mix takes.

    Null texts have no words and a null source is a source of its own. Rows equal in id and text
    draw the same key and are taken or left together. An empty table gives an empty report.
    """
    checkpoint_root(docs.sparkSession)
    rows = measured(docs.select(id_col, text_col, source_col), id_col, text_col, source_col)
    narrow = rows.withColumn("doc", F.col(f"doc.{id_col}")).checkpoint()
    return with_epochs(narrow, source_plan(narrow, **shares)).select(
        F.col("doc").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **shares) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, columns unchanged."""
    checkpoint_root(docs.sparkSession)
    rows = measured(docs, id_col, text_col, source_col)
    plan = source_plan(rows.drop("doc").checkpoint(), **shares)
    copies = free_name(docs, "copy")
    return (with_epochs(rows, plan).filter("times > 0")
            .select("doc.*", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias(copies)).drop(copies))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document so that the sources meet their target weights."""
    return mix_report(read_table(spark, data_dir, "documents"))
