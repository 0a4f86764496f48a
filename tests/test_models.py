"""Forecasts, anomaly flags, clusters and random walks against plain-Python checks."""

import math
import os
from collections import defaultdict

import duckdb
import pytest

from sparkgrid.plans import models, ranking
from sparkgrid.sources.tables import POLLUTION, SCHEMAS


def test_forecast_matches_a_direct_computation(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    hourly = models.hourly_totals(spark, tables).collect()
    series = defaultdict(dict)
    for r in hourly:
        series[r["report_id"]][r["hour"]] = r["total"]
    got = {r["report_id"]: r for r in models.traffic_count_forecast(spark, tables).collect()}
    assert set(got) == set(series)
    for sensor, hours in series.items():
        last = max(hours)
        target = got[sensor]["forecast_hour"]
        assert (target - last).total_seconds() == 3600
        seasonal = [v for h, v in hours.items() if 0 < (target - h).total_seconds() / 3600 <= 168
                    and ((target - h).total_seconds() / 3600) % 24 == 0]
        recent = [v for h, v in hours.items() if 0 < (target - h).total_seconds() / 3600 <= 3]
        s = sum(seasonal) / len(seasonal) if seasonal else None
        r = sum(recent) / len(recent) if recent else None
        want = r if s is None else s if r is None else 0.7 * s + 0.3 * r
        assert got[sensor]["forecast"] == pytest.approx(want)


@pytest.mark.parametrize("measure", models.MEASURES)
def test_an_outlier_in_any_measure_is_flagged(spark, tmp_out, measure):
    # Made-up readings of one station, with one wild value and one unreadable one.
    usual = [dict.fromkeys(models.MEASURES, str(50 + k % 5)) | {"ts_text": f"2014-08-{k % 28 + 1:02d} 08:{k % 60:02d}:00"} for k in range(200)]
    usual[17][measure], usual[30][measure] = "500", "-"
    rows = [r | {"lon": "1", "lat": "2", "file_name": "pollutionData7.csv", "received_at": None} for r in usual]
    schema = SCHEMAS[POLLUTION.table]
    table = spark.createDataFrame([tuple(r[f] for f in schema.names) for r in rows], schema)
    table.write.parquet(f"{tmp_out}/pollution_readings.parquet")
    flags = models.pollution_anomaly_flags(spark, tmp_out).collect()
    assert [(r["source"], r["measure"], r["value"]) for r in flags] == [("7.csv", measure, 500)]


def test_every_sensor_gets_one_cluster(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rows = models.sensor_profile_clusters(spark, tables, k=3).collect()
    ids = [r["report_id"] for r in rows]
    assert len(ids) == len(set(ids)) > 0
    assert all(0 <= r["cluster"] < 3 and 0 <= r["peak_hour"] <= 23 for r in rows)


def test_random_walks_keep_every_walker_and_track_the_ranks(spark, data_root, tmp_out):
    tables = os.path.join(data_root, "sf0.001")
    links = spark.read.parquet(f"{tables}/link_lists.parquet")
    walks = {r["node"]: r for r in ranking.run_random_walks(spark, links, tmp_out, walkers_per_node=64, steps=3).collect()}
    exact = ranking.run_pagerank(spark, links, tmp_out + "/exact", tol=-1, max_rounds=3)
    ranks = {r["node"]: r["rank"] for r in exact.state.collect()}
    declared = duckdb.sql(
        f"SELECT COUNT(DISTINCT trim(node, ' ' || chr(9) || chr(13) || chr(10))) FROM '{tables}/link_lists.parquet'"
    ).fetchall()[0][0]
    assert sum(r["visits"] for r in walks.values()) == 64 * declared
    assert set(walks) == set(ranks)
    # Sampling error of a mean of 64 * N draws: compare the largest ranks loosely.
    top = sorted(ranks, key=ranks.get, reverse=True)[:5]
    for node in top:
        assert walks[node]["estimate"] == pytest.approx(ranks[node], rel=0.35, abs=3 / math.sqrt(64))


def test_readings_are_gone_through_once_for_the_clusters(spark, data_root, monkeypatch):
    """The rows that K-means reads come from a written table, not from the readings."""
    fitted = []
    fit = models.KMeans.fit
    monkeypatch.setattr(models.KMeans, "fit", lambda self, rows: fitted.append(rows) or fit(self, rows))
    models.sensor_profile_clusters(spark, os.path.join(data_root, "sf0.001"), k=3)
    assert not any("traffic_readings" in name for name in fitted[0].inputFiles())
