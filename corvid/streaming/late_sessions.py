"""Sessions that a late row joins together, kept up to date from a stream.

Events are dealt to days and users to ``USER_GROUPS`` groups. State is kept per group and day, so that a
very active user's history is spread over tasks, a batch only touches the days it has rows for, and the
many users with a play or two a day share one call. Events near midnight are
also shown to the day beyond it, where they connect sessions but are not counted. State holds the time
and arrival number of each event, so the result is the same however the stream is cut into batches.

Each batch writes the sessions of every user and day it changed, which replace the day's former ones: where a late
row has joined two sessions, one stands in their place. Sessions that reach over midnight are put together
when the result is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

GAP = 1800 * 1_000_000
DAY = 86_400 * 1_000_000
#: Sessions of one user and day, as lists with an entry for each session; times are in microseconds.
PIECES = "first array<long>, last array<long>, n_rows array<long>, n_bridges array<long>"
KEYS = ["user_id", "day"]
USER_GROUPS = 64


def bridges(times: np.ndarray, arrivals: np.ndarray, gap: int = GAP) -> np.ndarray:
    """Which events joined two sessions when they arrived; events are in order of time, then arrival.

    Such an event lies within ``gap`` of the nearest earlier arrivals on both sides, which lie ``gap`` or
    more apart.
    """
    found = np.zeros(len(times), bool)
    times, arrivals = times.tolist(), arrivals.tolist()
    before: list[int] = []  # the positions to the left that arrived before everything between
    left = [-1] * len(times)
    for i, arrived in enumerate(arrivals):
        while before and arrivals[before[-1]] > arrived:
            late = before.pop()
            if left[late] >= 0:
                a, t, b = times[left[late]], times[late], times[i]
                found[late] = t - a < gap and b - t < gap <= b - a
        left[i] = before[-1] if before else -1
        before.append(i)
    return found


def day_sessions(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a batch's events of one group of users and day to the state, and return the day's sessions of users with new events."""
    new = np.concatenate([frame[["user_id", "time", "arrival_no"]].to_numpy(np.int64) for frame in frames])
    events = np.concatenate([np.frombuffer(state.get[0], np.int64).reshape(-1, 3), new]) if state.exists else new
    state.update((events.tobytes(),))
    events = events[np.isin(events[:, 0], new[:, 0])]
    users, times, arrivals = events[np.lexsort((events[:, 2], events[:, 1], events[:, 0]))].T
    start = key[1] * DAY
    own = (times >= start) & (times < start + DAY)
    other_user = np.diff(users, prepend=users[0]) != 0
    # Users are set two days apart, so that no session reaches from one to the next.
    apart = times - start + np.cumsum(other_user) * 2 * DAY
    firsts = np.flatnonzero(np.diff(apart, prepend=apart[0] - GAP) >= GAP)
    lasts = np.append(firsts[1:], len(times)) - 1
    sums = lambda flags: np.add.reduceat(flags.astype(np.int64), firsts)
    ends = np.flatnonzero(np.diff(users[firsts])) + 1
    lists = lambda values: [part.tolist() for part in np.split(values, ends)]
    ids = users[firsts][np.append(0, ends)]
    yield pd.DataFrame({"user_id": ids, "day": key[1], "first": lists(times[firsts]), "last": lists(times[lasts]),
                        "n_rows": lists(sums(own)), "n_bridges": lists(sums(own & bridges(apart, arrivals)))})


def daily_sessions(plays: DataFrame) -> DataFrame:
    """Stream of ``(user_id, day)`` with all sessions of the day, whenever the day gets new ``plays``."""
    time = F.unix_micros(F.col("started_at").cast("timestamp"))
    # An event within a gap of midnight belongs to both days.
    days = F.array_distinct(F.transform(F.array(F.lit(0), F.lit(-GAP + 1), F.lit(GAP - 1)), lambda off: F.floor((F.col("time") + off) / DAY)))
    events = (plays.filter("started_at is not null").select("user_id", "arrival_no", time.alias("time"))
              .select("user_id", "arrival_no", "time", F.explode(days).alias("day")))
    return events.withColumn("users", F.pmod(F.hash("user_id"), F.lit(USER_GROUPS))).groupBy("users", "day").applyInPandasWithState(
        day_sessions, f"user_id long, day long, {PIECES}", "events binary", "update", GroupStateTimeout.NoTimeout)


def bridged_sessions(days: DataFrame) -> DataFrame:
    """``(user_id, session_start, session_end, n_rows, n_bridges)`` of sessions with a bridge, from the latest ``days``."""
    piece = F.explode(F.arrays_zip("first", "last", "n_rows", "n_bridges")).alias("p")
    pieces = days.select("user_id", "day", piece).select("user_id", "day", "p.*")
    # Only what comes near midnight can go on in another day.
    whole = (F.col("first") >= F.col("day") * DAY + GAP) & (F.col("last") < (F.col("day") + 1) * DAY - GAP)
    by_start = Window.partitionBy("user_id").orderBy("first", "day")
    reached = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    numbered = (pieces.filter(~whole).withColumn("begins", F.coalesce((F.col("first") - reached >= GAP), F.lit(True)).cast("int"))
                .withColumn("session", F.sum("begins").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    joined = numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_rows").alias("n_rows"), F.sum("n_bridges").alias("n_bridges"))
    columns = ["user_id", "first", "last", "n_rows", "n_bridges"]
    at = lambda micros: F.timestamp_micros(micros).cast("timestamp_ntz")
    return (pieces.filter(whole).select(*columns).union(joined.select(*columns)).filter("n_bridges > 0")
            .select("user_id", at(F.col("first")).alias("session_start"), at(F.col("last") + GAP).alias("session_end"), "n_rows", "n_bridges"))
