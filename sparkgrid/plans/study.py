"""The traffic study: cut sensor files to a date range, then rank the sensors by their
totals in one hour of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkgrid.functions.numeric import exact_sum, half_up
from sparkgrid.operators import readings
from sparkgrid.operators.slots import in_range, parse_bound
from sparkgrid.plans.sensors import load_raw, write_range_extract
from sparkgrid.session import written
from sparkgrid.sources import sinks
from sparkgrid.sources.tables import TRAFFIC


def ranked_sensors(raw: DataFrame, lo: str, hi: str, hour: int) -> DataFrame:
    """(position, report_id, total, average) of the sensors with valid readings at ``hour`` from ``lo`` to ``hi``.

    Repeated rows all count.  The average is for each calendar day of the range.  Positions go
    by total, then id; they are dealt after the sums, over one row for each sensor.
    """
    days = (parse_bound(hi).date() - parse_bound(lo).date()).days + 1
    valid = readings.classify(raw, TRAFFIC).where(F.col("reason").isNull())
    counted = valid.where(in_range(F.col("ts"), lo, hi) & (F.hour("ts") == hour))
    totals = counted.groupBy("report_id").agg(exact_sum("measure", "a sensor's total").alias("total"))
    place = F.row_number().over(Window.orderBy(F.desc("total"), "report_id")).cast("long")
    return totals.select(place.alias("position"), "report_id", "total", half_up(F.col("total") / F.lit(float(days)), 2).alias("average"))


def run_traffic_study_job(
    spark: SparkSession,
    input_path: str | list[str],
    output_path: str,
    lo: str,
    hi: str,
    hour: int = 8,
    input_format: str = "titled-csv",
) -> DataFrame:
    """Run the whole study on sensor files and return the ranking.

    Writes the extract of the range (``files``, ``quarantine`` and ``manifest``, as the extract job
    does) and ``ranking``, all below ``output_path``, which must be new.  The text is parsed once,
    into a columnar copy in the scratch folder from which each step reads its own columns.
    """
    sinks.refuse_existing(spark, output_path)
    raw = written(load_raw(spark, input_path, TRAFFIC, input_format), "study-rows")
    write_range_extract(raw, output_path, TRAFFIC, lo, hi)
    ranked_sensors(raw, lo, hi, hour).write.parquet(f"{output_path}/ranking")
    return spark.read.parquet(f"{output_path}/ranking")
