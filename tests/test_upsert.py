"""The stored latest-rating table is the same whatever the batch split, order or replays."""

import pytest

from corvid.jobs import ratings
from corvid.jobs.common import table
from tests.helpers import rows_of_spark, sort_key


def test_batch_split_and_replay(spark, sf001, tmp_path):
    one = ratings.latest_ratings_upsert(spark, sf001, str(tmp_path / "one"), batches=1)
    three = ratings.latest_ratings_upsert(spark, sf001, str(tmp_path / "three"), batches=3,
                                          delivery="ratings")
    assert sorted(rows_of_spark(one), key=sort_key) == sorted(rows_of_spark(three), key=sort_key)
    store = ratings.latest_ratings_table(spark, str(tmp_path / "three"))
    partitions = sorted(p.name for p in (tmp_path / "three").glob("_batch=*"))
    assert len(partitions) == 3
    batch = table(spark, sf001, "ratings")
    ratings.merge_rating_batch(store, batch, "ratings-0-of-3")
    assert sorted(p.name for p in (tmp_path / "three").glob("_batch=*")) == partitions
    ratings.merge_rating_batch(store, batch, "replayed-under-new-id")
    again = ratings.current_ratings_view(store)
    assert sorted(rows_of_spark(again), key=sort_key) == sorted(rows_of_spark(one), key=sort_key)


def test_repeated_batch_replaces_itself(spark, tmp_path):
    store = ratings.latest_ratings_table(spark, str(tmp_path / "table"))
    schema = "user_id long, movie_id long, rating int, timestamp long"
    add = lambda rows, name: ratings.merge_rating_batch(store, spark.createDataFrame(rows, schema), name)
    add([(1, 1, 5, 300), (2, 2, 2, 10), (3, 3, None, 5), (4, 4, 3, None)], "a")
    add([(1, 1, 4, 200), (1, 1, 3, 200)], "b")
    add([], "c")
    rows = lambda: sorted(tuple(r) for r in store.read().collect())
    assert rows() == [(1, 1, 300, 5), (2, 2, 10, 2)]
    add([(2, 2, 2, 10)], "a")
    assert rows() == [(1, 1, 200, 4), (2, 2, 10, 2)]


def test_quarantine_without_rejected_rows(spark, tmp_path):
    from corvid.jobs import weather
    from corvid.schemas import TABLES

    rows = [("QKE00000003", 20000101, "TMAX", 10.0, None, None, "S", "0700")]
    spark.createDataFrame(rows, TABLES["readings"]).write.parquet(str(tmp_path / "readings.parquet"))
    out = weather.readings_quarantine(spark, str(tmp_path), str(tmp_path / "out"))
    assert [r.status for r in out.collect()] == ["ok"]
    assert [tuple(r) for r in spark.read.json(str(tmp_path / "out" / "counts")).select("status", "n").collect()] == [("ok", 1)]
