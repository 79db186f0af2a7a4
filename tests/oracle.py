"""Comparing a DataFrame with the result of a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("ledger_feed", "txn_feed", "loyalty_feed", "source_map", "recon_audit", "ingest_manifest")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(df, folder: str, sql: str, ordered_by: list[str] | None = None):
    """Same columns and the same multiset of rows (doubles to 6 decimals)."""
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = normalized(got), normalized(expected)
    if g != e:
        missing = [r for r in e if r not in set(g)][:5]
        extra = [r for r in g if r not in set(e)][:5]
        raise AssertionError(f"rows differ; expected-not-got {missing}; got-not-expected {extra}")
    if ordered_by:
        idx = [df.columns.index(c) for c in ordered_by]
        keys = [tuple("" if r[i] is None else r[i] for i in idx) for r in got]
        assert keys == sorted(keys), "rows are not in the stated order"
