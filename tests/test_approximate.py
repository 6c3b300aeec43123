"""Sketch-based results checked against exact counts and the rank tolerances they promise."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from corvid.jobs import ratings, spending, text, weather
from corvid.jobs.common import table


def positions(values, v):
    ordered = sorted(values)
    first = ordered.index(v) + 1
    last = len(ordered) - ordered[::-1].index(v)
    return first, last


def within(values, v, q, slack):
    n = len(values)
    lo, hi = positions(values, v)
    target = q * n
    return lo - slack <= target <= hi + slack


def test_distinct_raters(spark, sf001):
    got = ratings.approx_distinct_raters(spark, sf001)
    exact = (table(spark, sf001, "ratings").groupBy("movie_id")
             .agg(F.countDistinct("user_id").alias("exact"), F.count(F.lit(1)).alias("rows")))
    joined = got.join(exact, "movie_id").collect()
    assert len(joined) == exact.count() == got.count()
    errors = [abs(r.approx_users - r.exact) / r.exact for r in joined]
    assert all(r.n_rows == r.rows for r in joined)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_price_quantiles(spark, sf001):
    rows = table(spark, sf001, "purchases").filter("item_id IS NOT NULL AND price IS NOT NULL").collect()
    prices = defaultdict(list)
    for r in rows:
        prices[r.item_id].append(r.price)
    got = spending.approx_price_quantiles(spark, sf001).collect()
    assert len(got) == len(prices)
    for r in got:
        vals = prices[r.item_id]
        assert r.n == len(vals) and r.p50 <= r.p95
        slack = 0.01 * len(vals) + 1
        assert within(vals, r.p50, 0.5, slack) and within(vals, r.p95, 0.95, slack)


def test_station_quantiles(spark, sf001):
    rows = (table(spark, sf001, "readings")
            .filter("measure_type IN ('TMAX', 'TMIN') AND temperature IS NOT NULL AND temperature <> -9999 "
                    "AND q_flag IS NULL").collect())
    temps = defaultdict(list)
    for r in rows:
        temps[(r.station_id, r.measure_type)].append(r.temperature / 10.0)
    got = weather.approx_station_temp_quantiles(spark, sf001).collect()
    assert len(got) == len(temps)
    for r in got:
        vals = temps[(r.station_id, r.measure_type)]
        assert r.n == len(vals) and r.p10 <= r.p50 <= r.p90
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert any(math.isclose(v, x) for x in vals)
            assert within([round(x, 6) for x in vals], round(v, 6), q, 0.01 * len(vals))


def test_heavy_hitters_bounds(spark, sf001):
    counts = {r.word: r["count"] for r in text.top_words(spark, sf001).collect()}
    total = sum(counts.values())
    got = {r.word: r.approx_count for r in text.approx_heavy_hitter_words(spark, sf001).collect()}
    for w, c in counts.items():
        if c >= 0.001 * total:
            assert w in got
        if c < 0.0009 * total:
            assert w not in got
    for w, c in got.items():
        assert counts[w] - 0.0001 * total <= c <= counts[w]
