"""Streams fed in several files and restarted part way give the same result as the batch jobs."""

import os
from datetime import datetime

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corvid.jobs import ratings, text
from corvid.streaming.late_sessions import day_sessions
from tests.helpers import rows_of_spark, sort_key

TABLES = {"ratings": 4, "book_lines": 3, "purchases": 3, "readings": 3, "plays": 5}


def split_table(src_dir, dst_dir, name, parts, upto):
    """Write the first ``upto`` of ``parts`` consecutive slices of a table as separate files."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    os.makedirs(os.path.join(dst_dir, f"{name}.parquet"), exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(upto):
        path = os.path.join(dst_dir, f"{name}.parquet", f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)


def same(a, b):
    assert sorted(rows_of_spark(a), key=sort_key) == sorted(rows_of_spark(b), key=sort_key)


@pytest.fixture(scope="module")
def staged(tmp_path_factory, odd):
    """The odd tables cut into files; each test first streams part of them, then the rest."""
    return str(tmp_path_factory.mktemp("stream-input")), odd


def test_users_share_a_call():
    """One call takes the plays of several users, keeps them apart, and returns only those with new plays."""
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    minute, state = 60_000_000, State()
    plays = lambda rows: iter([pd.DataFrame([(u, m * minute, n) for u, m, n in rows], columns=["user_id", "time", "arrival_no"])])
    call = lambda rows: pd.concat(day_sessions((5, 0), plays(rows), state)).set_index("user_id")
    first = call([(1, 10, 0), (2, 20, 1), (1, 50, 2)])
    assert first.n_rows.to_dict() == {1: [1, 1], 2: [1]}
    second = call([(1, 30, 3)])
    assert second.n_rows.to_dict() == {1: [3]} and second.n_bridges.to_dict() == {1: [1]}
