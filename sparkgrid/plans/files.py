"""Sensor files put in order: each sensor's lines in its own file, sorted by time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkgrid.operators.readings import is_header
from sparkgrid.plans.sensors import load_raw
from sparkgrid.sources import sinks
from sparkgrid.sources.tables import TRAFFIC, read_table

FIELDS = list(TRAFFIC.fields)

TRAFFIC_FILES_REBUILD_SQL = f"""
SELECT 'trafficData' || report_id || '.csv' AS file_name,
       row_number() OVER (PARTITION BY report_id ORDER BY ts_text, {', '.join(FIELDS)}) AS line, {', '.join(FIELDS)}
FROM traffic_readings WHERE ts_text <> 'TIMESTAMP'
"""


def own_file() -> F.Column:
    """Name of the file that a line belongs to by its sensor."""
    return F.concat(F.lit("trafficData"), "report_id", F.lit(".csv"))


def sorted_lines(raw: DataFrame) -> DataFrame:
    """All data lines with their own file and their place there, counted from 1.

    Lines are numbered within each hour of a sensor, and hours start after the lines of
    those before, so a sensor with a large share of all lines is spread over many tasks.
    """
    lines = raw.where(~is_header(TRAFFIC)).select(own_file().alias("file_name"), *FIELDS)
    lines = lines.withColumn("hour", F.substring("ts_text", 1, 13))
    ahead = Window.partitionBy("file_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = lines.groupBy("file_name", "hour").agg(F.count(F.lit(1)).alias("n"))
    starts = hours.select("file_name", "hour", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("file_name", "hour").orderBy("ts_text", *FIELDS))
    return lines.join(starts, ["file_name", "hour"]).select("file_name", (F.col("start") + place).alias("line"), *FIELDS)


def traffic_files_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every traffic line in the file of its own sensor, in time order."""
    return sorted_lines(read_table(spark, tables_dir, TRAFFIC.table))


def run_files_rebuild_job(
    spark: SparkSession, input_path: str | list[str], output_path: str, input_format: str = "parquet"
) -> None:
    """Write ``<output>/files/file_name=<name>/`` with a header line and the sensor's lines, and
    ``<output>/moved``: how many lines of each old file went to another."""
    sinks.refuse_existing(spark, output_path)
    raw = load_raw(spark, input_path, TRAFFIC, input_format)
    lines = sorted_lines(raw)
    names = [F.lit(TRAFFIC.header_time if f == "ts_text" else f).alias(f) for f in FIELDS]
    headers = raw.where(~is_header(TRAFFIC)).select(own_file().alias("file_name")).distinct()
    rows = lines.unionByName(headers.select("file_name", F.lit(0).cast("long").alias("line"), *names))
    sinks.write_per_source(rows, FIELDS, F.col("line") == 0, f"{output_path}/files", order=["line"])
    data = raw.where(~is_header(TRAFFIC))
    moved = data.groupBy("file_name").agg(F.count_if(F.col("file_name") != own_file()).alias("moved"))
    moved.write.parquet(f"{output_path}/moved")
