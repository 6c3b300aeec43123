"""Distributed ranks equal positions in a full sort, across many partitions."""

import pytest
from pyspark.sql import functions as F

from corvid.operators.ranking import rank_rows, top_rows


@pytest.fixture
def many_partitions(spark):
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)


def test_rank_rows_many_partitions(spark, many_partitions):
    df = spark.range(20000).select(F.col("id"), (F.col("id") * 7919 % 101).alias("v"),
                                   F.when(F.col("id") % 13 == 0, None).otherwise(F.col("id") % 5).alias("w"))
    order = [F.desc("v"), F.asc_nulls_last("w"), F.asc("id")]
    out = rank_rows(df, order)
    assert out.rdd.getNumPartitions() > 1
    got = [(r.id, r["rank"]) for r in out.collect()]
    assert [r for _, r in got] == list(range(1, 20001))
    expected = sorted(((r.id, r.v, r.w) for r in df.collect()),
                      key=lambda t: (-t[1], t[2] is None, t[2] if t[2] is not None else 0, t[0]))
    assert [i for i, _ in got] == [t[0] for t in expected]


def test_top_rows(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 7.0), (4, None)], "id long, x double")
    assert [tuple(r) for r in top_rows(df, [F.desc_nulls_last("x"), F.asc("id")], 3).collect()] == [
        (3, 7.0, 1), (1, 5.0, 2), (2, 5.0, 3)]
    assert top_rows(df, [F.asc("id")], 0).count() == 0
