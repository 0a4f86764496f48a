"""Time-slot totals, top-1 and top-k, period averages and date-range cuts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkgrid.functions.numeric import exact_sum, half_up
from sparkgrid.functions.text import decimal_text, in_slot, integer_text, lenient_timestamp
from sparkgrid.operators.readings import is_header
from sparkgrid.sources.tables import Feed


def slot_rows(raw: DataFrame, feed: Feed, month: str = "2014-08", hour: int = 8) -> DataFrame:
    """Raw rows whose time text matches the (month, hour) slot as a whole string."""
    return raw.where(in_slot("ts_text", month, hour, feed.separator))


def slot_totals(raw: DataFrame, feed: Feed, month: str = "2014-08", hour: int = 8) -> DataFrame:
    """Exact 64-bit total of the integer measure per key over the slot rows.

    Slot rows whose measure is not an integer are skipped (see
    :func:`slot_rejects`).  The sum is partial per task before the shuffle, so
    a key holding a large share of the rows costs one row per task.
    """
    counted = slot_rows(raw, feed, month, hour).select(
        feed.key().alias(feed.key_name), integer_text(feed.measure).alias("measure")
    )
    return (
        counted.where(F.col("measure").isNotNull())
        .groupBy(feed.key_name)
        .agg(exact_sum("measure", "slot total").alias("total"))
    )


def slot_rejects(raw: DataFrame, feed: Feed, month: str = "2014-08", hour: int = 8) -> DataFrame:
    """Slot rows set aside because their measure is not an integer."""
    return slot_rows(raw, feed, month, hour).where(integer_text(feed.measure).isNull())


def top_group(
    totals: DataFrame,
    key: str,
    value: str,
    empty_value=0,
) -> DataFrame:
    """The one row with the largest positive value; ties go to the smallest key.

    With no positive value the row is ``('', empty_value)``.  Computed as one
    ``min`` over ``(-value, key)`` structs, which aggregates partially in every
    task and never sorts the totals.
    """
    best = (
        totals.where(F.col(value) > 0)
        .agg(F.min(F.struct((-F.col(value)).alias("neg"), F.col(key).alias("k"))).alias("b"))
    )
    return best.select(
        F.coalesce(F.col("b.k"), F.lit("")).alias(key),
        F.coalesce(-F.col("b.neg"), F.lit(empty_value).cast(totals.schema[value].dataType)).alias(value),
    )


def top_group_per(
    totals: DataFrame, by: list[str], key: str, value: str
) -> DataFrame:
    """:func:`top_group` for every combination of the ``by`` columns present."""
    best = (
        totals.where(F.col(value) > 0)
        .groupBy(*by)
        .agg(F.min(F.struct((-F.col(value)).alias("neg"), F.col(key).alias("k"))).alias("b"))
    )
    return best.select(*by, F.col("b.k").alias(key), (-F.col("b.neg")).alias(value))


def top_k(totals: DataFrame, key: str, value: str, k: int, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest values, ties by smallest key, numbered from 1.

    ``limit`` after ``orderBy`` plans as a per-task top-k merged once, so only
    ``k`` rows per task travel.
    """
    order = [F.col(value).desc(), F.col(key).asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), key, value
    )


def period_average(
    raw: DataFrame,
    feed: Feed,
    month: str = "2014-08",
    hour: int = 8,
    days: int = 31,
    group: str = "file_name",
) -> DataFrame:
    """Mean daily slot total per file: the slot sum over ``days``, 2 decimals, halves up.

    Every file appears, including files with no readable slot row (average
    0.0), because the slot test is applied inside the aggregate rather than as
    a filter.  Measures are read as decimals after trimming.
    """
    value = F.when(in_slot("ts_text", month, hour, feed.separator), decimal_text(feed.measure))
    sums = raw.groupBy(group).agg(F.sum(value).alias("s"))
    return sums.select(
        group,
        half_up(F.coalesce(F.col("s"), F.lit(0.0)) / F.lit(float(days)), 2)
        .alias("average"),
    )


def parse_bound(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def in_range(ts: Column, lo: str, hi: str) -> Column:
    """Closed range test on a parsed time."""
    return ts.between(F.lit(parse_bound(lo)).cast("timestamp_ntz"), F.lit(parse_bound(hi)).cast("timestamp_ntz"))


def range_extract(
    raw: DataFrame, feed: Feed, lo: str, hi: str
) -> tuple[DataFrame, DataFrame]:
    """Rows dated within ``[lo, hi]`` and rows whose time text does not parse.

    The time is the trimmed text read with ``T`` or a space and an optional
    fraction; header lines are neither kept nor rejected.
    """
    ts = lenient_timestamp("ts_text")
    data = raw.where(~is_header(feed))
    kept = data.where(in_range(ts, lo, hi))
    rejected = data.where(ts.isNull())
    return kept, rejected


def range_manifest(raw: DataFrame, feed: Feed, lo: str, hi: str) -> DataFrame:
    """Per file: data rows, rows kept by the range and rows whose time does not parse."""
    ts = lenient_timestamp("ts_text")
    data = ~is_header(feed)
    return raw.groupBy("file_name").agg(
        F.count_if(data).alias("rows"),
        F.count_if(data & in_range(ts, lo, hi)).alias("kept"),
        F.count_if(data & ts.isNull()).alias("rejected"),
    )
