"""Physical plans: pruned and filtered scans, broadcast lookups, bounded top-k, no Python rows."""

from pyspark.sql import functions as F

from corvid.jobs import ratings, spending, text, weather
from corvid.operators.validation import tag_rows


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_is_broadcast_and_scan_pruned(spark, sf001):
    p = plan_of(ratings.rated_movies_with_titles(spark, sf001, n=20))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "ReadSchema: struct<movie_id:bigint,rating:int>" in p


def test_filters_reach_the_scan(spark, sf001):
    p = plan_of(weather.station_extreme_report(spark, sf001, "C", "Min"))
    assert "PushedFilters: [IsNotNull(measure_type), EqualTo(measure_type,TMIN)" in p
    assert "ReadSchema: struct<station_id:string,measure_type:string,temperature:float>" in p


def test_top_k_is_bounded(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(spending.top_values(spark, sf001))
    assert "TakeOrderedAndProject" in plan_of(ratings.popular_movies(spark, sf001, n=20))


def test_partial_aggregation(spark, sf001):
    p = plan_of(text.top_words(spark, sf001, n=10))
    assert p.count("HashAggregate") >= 2


def first_exchange(df):
    """The lowest exchange of a plan, with what runs before it."""
    return plan_of(df).split("Exchange hashpartitioning")[-1]


def test_rating_history_deals_rows_before_adding_up(spark, sf001):
    assert "Aggregate" not in first_exchange(ratings.rating_history(spark, sf001))


def test_copies_are_counted_after_dealing_rows(spark):
    rows = spark.range(10).selectExpr("id", "id % 2 as x")
    tagged = tag_rows(rows, [("odd", F.col("x") == 1)], copy_chunk=3)
    assert "Aggregate" not in first_exchange(tagged)
    assert sorted((r.id, r.status) for r in tagged.collect()) == [(i, "odd" if i % 2 else "ok") for i in range(10)]
