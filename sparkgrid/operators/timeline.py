"""Gaps and sessions in each sensor's sequence of reading times.

A per-sensor window over all its readings would put a sensor holding a third
of all rows into one task.  Instead the times are cut into fixed buckets
(default one hour): consecutive times inside a bucket are compared with a
window over ``(sensor, bucket)``, and the step from one non-empty bucket to the
next is compared on a per-bucket summary whose size is bounded by the time
span, not by the number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkgrid.functions.numeric import exact_sum
from sparkgrid.functions.time import micros_between, seconds_between


def _bucket(ts: str, bucket_seconds: int):
    return F.floor(F.timestamp_diff("SECOND", F.lit("1900-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts)) / bucket_seconds)


def gaps(times: DataFrame, key: str, ts: str, min_gap_seconds: float, bucket_seconds: int = 3600) -> DataFrame:
    """Consecutive distinct times of a key more than ``min_gap_seconds`` apart.

    ``times`` has one row per distinct ``(key, ts)``.  Returns ``key,
    gap_start, gap_end`` (earlier and later time of each such pair).
    """
    limit = int(round(min_gap_seconds * 1_000_000))
    b = times.select(key, ts, _bucket(ts, bucket_seconds).alias("bucket"))
    w = Window.partitionBy(key, "bucket").orderBy(ts)
    inside = (
        b.withColumn("prev", F.lag(ts).over(w))
        .where(F.col("prev").isNotNull() & (micros_between("prev", ts) > limit))
        .select(key, F.col("prev").alias("gap_start"), F.col(ts).alias("gap_end"))
    )
    spans = b.groupBy(key, "bucket").agg(F.min(ts).alias("first"), F.max(ts).alias("last"))
    wb = Window.partitionBy(key).orderBy("bucket")
    across = (
        spans.withColumn("prev_last", F.lag("last").over(wb))
        .where(F.col("prev_last").isNotNull() & (micros_between("prev_last", "first") > limit))
        .select(key, F.col("prev_last").alias("gap_start"), F.col("first").alias("gap_end"))
    )
    return inside.unionByName(across)


def sessions(
    readings: DataFrame,
    key: str,
    ts: str,
    value: str,
    max_gap_seconds: float,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Activity sessions per key: a new session starts at the first time and after
    every gap of more than ``max_gap_seconds`` between consecutive distinct times.

    ``readings`` may repeat times; every reading counts.  Returns ``key,
    session_start, session_end, readings, total``.  Each distinct time learns
    its session start from the latest start at or before it: inside its bucket
    by a running maximum, and from earlier buckets through the bucket summary.
    """
    limit = int(round(max_gap_seconds * 1_000_000))
    per_time = readings.groupBy(key, ts).agg(
        F.count(F.lit(1)).alias("n"), exact_sum(value).alias("s")
    ).withColumn("bucket", _bucket(ts, bucket_seconds))
    w = Window.partitionBy(key, "bucket").orderBy(ts)
    spans = per_time.groupBy(key, "bucket").agg(F.min(ts).alias("first"), F.max(ts).alias("last"))
    wb = Window.partitionBy(key).orderBy("bucket")
    spans = spans.withColumn("prev_last", F.lag("last").over(wb))
    marked = (
        per_time.join(spans.select(key, "bucket", "first", "prev_last"), [key, "bucket"])
        .withColumn("prev", F.lag(ts).over(w))
        .withColumn(
            "starts",
            F.when(F.col("prev").isNotNull(), micros_between("prev", ts) > limit)
            .otherwise(F.col("prev_last").isNull() | (micros_between("prev_last", ts) > limit)),
        )
        .withColumn("start_here", F.when(F.col("starts"), F.col(ts)))
        .withColumn("open_start", F.max("start_here").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    # The last session start of each bucket, carried forward to later buckets.
    last_start = marked.groupBy(key, "bucket").agg(F.max("start_here").alias("bucket_last_start"))
    carried = last_start.withColumn(
        "carry",
        F.max("bucket_last_start").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
    ).select(key, "bucket", "carry")
    assigned = marked.join(carried, [key, "bucket"]).withColumn(
        "session_start", F.coalesce("open_start", "carry")
    )
    return assigned.groupBy(key, "session_start").agg(
        F.max(ts).alias("session_end"),
        F.sum("n").alias("readings"),
        exact_sum("s").alias("total"),
    )


def gap_minutes(g: DataFrame) -> DataFrame:
    return g.withColumn("minutes", seconds_between("gap_start", "gap_end") / F.lit(60.0))
