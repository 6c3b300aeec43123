"""Global ordering, ranks and top-k.

``rank_rows`` numbers the rows of a result 1, 2, 3 ... in a total order without moving all
rows into one task. The result is range-partitioned, sorted within partitions and checkpointed
so that the partition sizes are fixed; a table with one row per partition (its size is bounded
by the partition count) gives each partition's offset. A rank is then the offset plus the row's
position inside its partition.

``top_rows`` is the bounded form: a sort with a limit, which Spark plans as a per-partition
top-k followed by a merge of at most ``k`` rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.session import checkpoint_root

_LOCAL_BITS = 33


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Append a 1-based ``name`` column numbering the rows in ``order``.

    ``order`` should be a total order (end it with a unique key) so that ranks are repeatable.
    The output partitions hold consecutive ranks in order (the broadcast join streams the
    checkpointed rows in place), so collecting the result yields rank order without a
    second sort.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_row_id", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    ranked = (tagged.join(F.broadcast(offsets), part == F.col("_part"))
              .withColumn(name, F.col("_offset") + local + F.lit(1)))
    return ranked.drop("_row_id", "_part", "_offset")


def top_rows(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, with a 1-based ``name`` column."""
    if n < 0:
        raise ValueError("n must be non-negative")
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def ranked(df: DataFrame, order: Sequence[Column], n: int | None = None,
           name: str = "rank") -> DataFrame:
    """All rows ranked in ``order`` or, when ``n`` is given, the first ``n`` of them."""
    if n is None:
        return rank_rows(df, order, name)
    return top_rows(df, order, n, name)


def top_rows_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each key in ``order``, with a 1-based ``name`` column.

    Spark drops rows beyond the first ``n`` in every task before it shuffles, so a key with very many
    rows sends few.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, position).filter(F.col(name) <= n).withColumn(name, F.col(name).cast("long"))
