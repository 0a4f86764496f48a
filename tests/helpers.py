"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "traffic_readings",
    "pollution_readings",
    "int_cells",
    "transition_cells",
    "start_vector",
    "link_lists",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df, digits=6):
    return sorted(
        (tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr
    )


def sql_rows(con, sql, digits=6):
    return sorted(
        (tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=repr
    )


def assert_same(df, con, sql, digits=6):
    got = rows_of(df, digits)
    want = sql_rows(con, sql, digits)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
