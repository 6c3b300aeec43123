"""Comparison of Spark results with DuckDB results over the same Parquet tables."""

import datetime
import decimal
import glob
import os

import duckdb

TABLES = ["ratings", "movie_catalog", "people", "friendships", "readings", "purchases", "book_lines", "plays"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if v != v:
            return "nan"
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bytes):
        return v.hex()
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = [tuple(norm(x) for x in r) for r in res.fetchall()]
    return cols, rows


def sort_key(row):
    return tuple((x is None, repr(type(x)), repr(x)) for x in row)


def assert_same(df, data_dir, sql, check_columns=True):
    cols, expected = duck(data_dir, sql)
    got = rows_of_spark(df)
    if check_columns:
        assert df.columns == cols, (df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    g = sorted(got, key=sort_key)
    e = sorted(expected, key=sort_key)
    for a, b in zip(g, e):
        assert a == b, (a, b)
