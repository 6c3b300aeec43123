"""Joins: size-checked broadcast lookups and null-safe key joins.

Key/value joins match null keys to null keys by default, as key/value pair joins do; pass
``null_safe=False`` for SQL semantics where a null key matches nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped whole to every executor; larger ones are
# joined by shuffling both sides on the key.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count is taken on ``df`` itself, so the size bound is proven for this data rather than
    assumed. Larger tables are returned unmarked and join through a shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def key_condition(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                  right_keys: Sequence[str], null_safe: bool = True) -> Column:
    cond = None
    for lk, rk in zip(left_keys, right_keys, strict=True):
        term = left[lk].eqNullSafe(right[rk]) if null_safe else left[lk] == right[rk]
        cond = term if cond is None else cond & term
    return cond


def lookup(df: DataFrame, table: DataFrame, key: str, table_key: str,
           on_missing: str = "error", max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Enrich ``df`` with the other columns of ``table`` matched on ``key = table_key``.

    ``table`` must have unique keys, or rows multiply. With ``on_missing="error"`` the job
    fails on the first row whose key the table lacks; with ``"null"`` such rows get nulls.
    The table is broadcast when its size allows.
    """
    if on_missing not in ("error", "null"):
        raise ValueError("on_missing must be 'error' or 'null'")
    marker = "_lookup_hit"
    side = table.withColumnRenamed(table_key, "_lookup_key").withColumn(marker, F.lit(True))
    side = broadcast_if_small(side, max_broadcast_rows)
    joined = df.join(side, df[key] == side["_lookup_key"], "left")
    if on_missing == "error":
        joined = joined.filter(F.assert_true(
            F.col(marker).isNotNull(), F.concat(F.lit(f"no lookup entry for {key} "),
                                                df[key].cast("string"))).isNull())
    return joined.drop("_lookup_key", marker)


def join_on(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str,
            null_safe: bool = True) -> DataFrame:
    """Equi-join on one key column per side; ``how`` is inner, left, right, full or left_anti."""
    cond = key_condition(left, right, [left_key], [right_key], null_safe)
    return left.join(right, cond, how)


def subtract_by_key(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                    null_safe: bool = True) -> DataFrame:
    """Rows of ``left`` whose key occurs nowhere in ``right``, repeats kept."""
    keys = right.select(F.col(right_key).alias("_rk")).distinct()
    cond = left[left_key].eqNullSafe(keys["_rk"]) if null_safe else left[left_key] == keys["_rk"]
    return left.join(keys, cond, "left_anti")


def cogroup(left: DataFrame, right: DataFrame, left_key: str, left_value: str,
            right_key: str, right_value: str, key: str = "key",
            left_name: str = "left", right_name: str = "right") -> DataFrame:
    """For every key on either side, the sorted list of each side's values.

    Null values are kept (sorted first); a side with no rows for a key gives an empty array.
    Each side is aggregated before the join, so the join sees one row per key and side. A key
    that holds a third of a side still ends in one array, since the output row is that array.
    """
    def side(df: DataFrame, k: str, v: str, out: str) -> DataFrame:
        vtype = df.schema[v].dataType.simpleString()
        values = F.transform(F.sort_array(F.collect_list(F.struct(F.col(v).alias("v")))),
                             lambda s: s["v"])
        return (df.groupBy(F.col(k).alias(key)).agg(values.alias(out))
                .withColumn(out, F.col(out).cast(f"array<{vtype}>")))

    lside = side(left, left_key, left_value, left_name)
    rside = side(right, right_key, right_value, right_name)
    joined = lside.join(rside, lside[key].eqNullSafe(rside[key]), "full")
    lt = left.schema[left_value].dataType.simpleString()
    rt = right.schema[right_value].dataType.simpleString()
    return joined.select(
        F.coalesce(lside[key], rside[key]).alias(key),
        F.coalesce(lside[left_name], F.array().cast(f"array<{lt}>")).alias(left_name),
        F.coalesce(rside[right_name], F.array().cast(f"array<{rt}>")).alias(right_name))
