"""Eight-hour means, episodes with their traffic, and revised totals, against DuckDB."""

import datetime as dt
import os

import pytest

from sparkgrid.plans import air, readings
from tests.helpers import assert_same, duck

CASES = [
    (air.pollution_eight_hour_peaks, air.POLLUTION_EIGHT_HOUR_PEAKS_SQL),
    (air.pollution_episode_traffic, air.POLLUTION_EPISODE_TRAFFIC_SQL),
    (readings.daily_total_revisions, readings.DAILY_TOTAL_REVISIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, query, sql):
    tables = os.path.join(data_root, scale)
    assert_same(query(spark, tables), duck(tables), sql)


def test_episodes_go_on_over_midnight_and_end_at_lower_readings(spark):
    at = dt.datetime(2014, 8, 1, 23, 0)
    steps = [(0, 160), (1800, 150), (3600, 170), (5400, 149), (7200, 200), (9001, 150), (86400, 150)]
    rows = [("a", at + dt.timedelta(seconds=s), v) for s, v in steps]
    counted = spark.createDataFrame(rows, "source string, ts timestamp_ntz, level long")
    found = air.high_episodes(counted, "level", 150, 1800).orderBy("episode_start").collect()
    seconds = [((r.episode_start - at).total_seconds(), (r.episode_end - at).total_seconds(), r.readings, r.peak) for r in found]
    assert seconds == [(0, 3600, 3, 170), (7200, 7200, 1, 200), (9001, 9001, 1, 150), (86400, 86400, 1, 150)]


def test_a_correction_counts_from_its_own_day(spark):
    at, came = dt.datetime(2014, 8, 1, 8), dt.datetime(2014, 8, 1, 9)
    rows = [("a", at, 10, came), ("b", at, 5, came), ("a", at, 7, came + dt.timedelta(days=2)), ("b", at, 5, came + dt.timedelta(days=3))]
    valid = spark.createDataFrame(rows, "report_id string, ts timestamp_ntz, vehicle_count long, received_at timestamp_ntz")
    found = readings.total_revisions(valid).orderBy("known_on").collect()
    assert [(r.known_on.day, r.readings, r.total) for r in found] == [(1, 2, 15), (3, 2, 12), (4, 2, 12)]
