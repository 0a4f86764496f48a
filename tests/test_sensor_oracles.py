"""Sensor queries against their DuckDB statements, on the small, mid and odd tables."""

import os

import pytest

from sparkgrid.plans import sensors as S
from tests.helpers import assert_same, duck

CASES = [
    (S.sensor_slot_totals, S.SENSOR_SLOT_TOTALS_SQL),
    (S.sensor_slot_totals_september, S.SENSOR_SLOT_TOTALS_SEPTEMBER_SQL),
    (S.busiest_traffic_sensor, S.BUSIEST_TRAFFIC_SENSOR_SQL),
    (S.top10_sensors_slot, S.TOP10_SENSORS_SLOT_SQL),
    (S.source_slot_totals, S.SOURCE_SLOT_TOTALS_SQL),
    (S.most_polluted_source, S.MOST_POLLUTED_SOURCE_SQL),
    (S.traffic_slot_filter, S.TRAFFIC_SLOT_FILTER_SQL),
    (S.pollution_slot_filter, S.POLLUTION_SLOT_FILTER_SQL),
    (S.traffic_readings_ingest, S.TRAFFIC_READINGS_INGEST_SQL),
    (S.pollution_readings_ingest, S.POLLUTION_READINGS_INGEST_SQL),
    (S.combined_sensor_feed, S.COMBINED_SENSOR_FEED_SQL),
    (S.pollution_source_keys, S.POLLUTION_SOURCE_KEYS_SQL),
    (S.traffic_daily_slot_average, S.TRAFFIC_DAILY_SLOT_AVERAGE_SQL),
    (S.pollution_daily_slot_average, S.POLLUTION_DAILY_SLOT_AVERAGE_SQL),
    (S.highest_average_traffic_file, S.HIGHEST_AVERAGE_TRAFFIC_FILE_SQL),
    (S.highest_average_pollution_file, S.HIGHEST_AVERAGE_POLLUTION_FILE_SQL),
    (S.traffic_august_extract, S.TRAFFIC_AUGUST_EXTRACT_SQL),
    (S.pollution_date_range_extract, S.POLLUTION_DATE_RANGE_EXTRACT_SQL),
    (S.traffic_file_manifest, S.TRAFFIC_FILE_MANIFEST_SQL),
    (S.sensor_totals_text_export, S.SENSOR_TOTALS_TEXT_EXPORT_SQL),
    (S.monthly_hourly_busiest_sensor, S.MONTHLY_HOURLY_BUSIEST_SENSOR_SQL),
    (S.sensor_daily_slot_totals, S.SENSOR_DAILY_SLOT_TOTALS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, query, sql):
    tables = os.path.join(data_root, scale)
    assert_same(query(spark, tables), duck(tables), sql)
