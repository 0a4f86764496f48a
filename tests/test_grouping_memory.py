"""Rows of a feed are moved by their keys before they are grouped, so no task holds a file's rows."""

import os

import pytest
from pyspark.sql import functions as F

from sparkgrid.operators.readings import dealt_by
from sparkgrid.plans import air, readings

QUERIES = [
    readings.traffic_speed_regression,
    readings.late_reading_report,
    readings.sensor_data_quality_report,
    air.pollution_eight_hour_peaks,
]


def grouped_while_read(frame) -> bool:
    """Whether the plan groups rows in a task that reads them from a file."""
    reading = False
    for line in reversed(frame._jdf.queryExecution().executedPlan().toString().splitlines()):
        if "Scan parquet" in line:
            reading = True
        elif "Exchange" in line:
            reading = False
        elif reading and "Aggregate" in line:
            return True
    return False


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_rows_are_moved_before_they_are_grouped(spark, data_root, query):
    assert not grouped_while_read(query(spark, os.path.join(data_root, "sf0.001")))


def test_few_cores_do_not_get_all_rows_at_once(spark, tmp_out):
    spark.range(20_000).selectExpr("id", "repeat('x', 50) AS text").write.parquet(tmp_out + "/rows")
    grouped = dealt_by(spark.read.parquet(tmp_out + "/rows"), "id").dropDuplicates(["id"])
    held = [r["count"] for r in grouped.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 20_000 and max(held) < 2_000
