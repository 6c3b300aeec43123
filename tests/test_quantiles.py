"""Exact medians and percentiles per group against sorted lists."""

import random
from statistics import median

import pytest

from corvid.operators.quantiles import least_reaching, middle_sums
from corvid.plans.ratings import ratings_with_titles


def test_against_sorted_lists(spark):
    draw = random.Random(2)
    groups = {k: [draw.randrange(-30, 30) for _ in range(n)] for k, n in {"a": 1, "b": 2, "c": 7, "hot": 3000}.items()}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("a", None), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v long")
    assert dict(map(tuple, middle_sums(df, ["k"], "v", "m").collect())) == {k: 2 * median(v) for k, v in groups.items()}
    reaching = {k: min(x for x in v if 100 * sum(y <= x for y in v) >= 90 * len(v)) for k, v in groups.items()}
    assert dict(map(tuple, least_reaching(df, ["k"], "v", 90, "m").collect())) == reaching


def test_required_titles(spark):
    ratings = spark.createDataFrame([(1, 5, 3, 0), (1, 6, None, None), (1, None, 1, 1), (1, 2 ** 62 + 1, 1, 1)],
                                    "user_id long, movie_id long, rating int, timestamp long")
    titles = spark.createDataFrame([(5, ""), (2 ** 62 + 1, "Far"), (2 ** 62, "Near")], "movie_id long, movie_title string")
    assert [r.movie_title for r in ratings_with_titles(ratings, titles, "null").collect()] == ["", None, None, "Far"]
    with pytest.raises(Exception, match="no entry for 6"):
        ratings_with_titles(ratings, titles).collect()
