"""User-function helpers: scalar functions, row predicates and broadcast dictionary lookups."""

import pytest
from pyspark.sql import functions as F

from corvid.operators.udfs import lookup_udf, row_predicate, scalar_udf


def test_scalar_udf_skips_nulls(spark):
    calls = []

    def square(x):
        calls.append(x)
        return x * x

    df = spark.createDataFrame([(3,), (None,), (-4,)], "v int")
    got = [r[0] for r in df.select(scalar_udf(square, "long")(F.col("v"))).collect()]
    assert got == [9, None, 16]


def test_row_predicate_sees_none(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 20)], "id long, age int")
    kept = df.filter(row_predicate(lambda i, a: a is not None and a < 10, "id", "age"))
    assert [r.id for r in kept.collect()] == [2]


def test_lookup_udf(spark):
    titles = {1: "One", 2: "Two"}
    find = lookup_udf(spark, titles, "string")
    df = spark.createDataFrame([(1,), (3,), (None,), (2,)], "k long")
    assert [r[0] for r in df.select(find(F.col("k"))).collect()] == ["One", None, None, "Two"]
    with pytest.raises(ValueError):
        lookup_udf(spark, titles, "string", max_entries=1)


def test_large_integers_stay_exact_beside_nulls(spark):
    from corvid.operators.udfs import lookup_udf, scalar_udf
    big = 9007199254740993
    df = spark.createDataFrame([(big,), (None,)], "n long")
    rows = df.select(scalar_udf(lambda v: v, "long")("n"), lookup_udf(spark, {big: "found"}, "string")("n")).collect()
    assert {tuple(r) for r in rows} == {(big, "found"), (None, None)}
