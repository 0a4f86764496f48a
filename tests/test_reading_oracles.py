"""Reading-quality and time-series queries against DuckDB, and the sketches
against exact ranks."""

import math
import os
from collections import defaultdict

import duckdb
import pytest

from sparkgrid.plans import graphs, readings as R


def _rank_ok(values, got, q, n):
    """``got`` is a value whose rank lies within 1% of n of rank ceil(q*n)."""
    values = sorted(values)
    target = max(1, math.ceil(q * n))
    lo = values.index(got) + 1
    hi = len(values) - values[::-1].index(got)
    slack = max(1, 0.01 * n)
    return lo - slack <= target <= hi + slack


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_slot_median_rank(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    rows = duckdb.sql(
        f"""SELECT report_id, CAST(vehicle_count AS BIGINT) FROM '{tables}/traffic_readings.parquet'
            WHERE regexp_full_match(ts_text, '2014-08-..T08:..:..')
              AND regexp_full_match(vehicle_count, '-?[0-9]+')"""
    ).fetchall()
    groups = defaultdict(list)
    for k, v in rows:
        groups[k].append(v)
    got = {r["report_id"]: r for r in R.approx_slot_median_count(spark, tables).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k]["readings"] == len(vals)
        assert _rank_ok(vals, got[k]["median"], 0.5, len(vals))


def test_hourly_quantile_ranks(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = duckdb.sql(
        f"""SELECT hour(CAST(ts_text AS TIMESTAMP)), CAST(vehicle_count AS BIGINT)
            FROM '{tables}/traffic_readings.parquet'
            WHERE regexp_full_match(ts_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              AND TRY_CAST(ts_text AS TIMESTAMP) IS NOT NULL
              AND regexp_full_match(vehicle_count, '-?[0-9]+')"""
    ).fetchall()
    groups = defaultdict(list)
    for h, v in rows:
        groups[h].append(v)
    got = {r["hour"]: r for r in R.approx_hourly_count_quantiles(spark, tables).collect()}
    assert set(got) == set(groups)
    for h, vals in groups.items():
        assert got[h]["readings"] == len(vals)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _rank_ok(vals, got[h][col], q, len(vals))
