"""Validation of raw sensor rows into typed readings, with a quarantine for the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkgrid.functions.text import integer_text, strict_timestamp
from sparkgrid.sources.tables import Feed

#: Tasks that the rows of one piece of a file, as Spark reads it, are dealt to.
PARTS_OF_A_SPLIT = 16

BAD_TIME = "bad_time"
BAD_MEASURE = "bad_measure"


def is_header(feed: Feed):
    """A file's header line, recognised by the title in its time field."""
    return F.col("ts_text") == F.lit(feed.header_time)


def parts_for(rows: DataFrame) -> int:
    """A number of tasks that follows the size of the files behind ``rows``, so what one holds doesn't grow.

    ``rows`` must come straight from files, without a shuffle before.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, PARTS_OF_A_SPLIT * rows.rdd.getNumPartitions())


def dealt_by(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows, straight from files, moved to tasks by these columns, to be grouped by them there.

    Where few rows are equal, grouping them in the task that reads them saves nothing and holds
    most rows of a file in memory at once.  The number of tasks is set, as Spark would otherwise
    join them to about one for each core.
    """
    return rows.repartition(parts_for(rows), *columns)


def classify(raw: DataFrame, feed: Feed) -> DataFrame:
    """Raw rows plus ``ts`` (parsed), ``measure`` (integer) and ``reason``.

    ``reason`` is null for a valid reading, ``bad_time`` when the time text is
    not exactly the feed's form or names no real date, ``bad_measure`` when the
    measure is not an optional minus sign and digits within 64 bits, and
    ``header`` for header lines.
    """
    ts = strict_timestamp("ts_text", feed.separator)
    measure = integer_text(feed.measure)
    return (
        raw.withColumn("ts", ts)
        .withColumn("measure", measure)
        .withColumn(
            "reason",
            F.when(is_header(feed), F.lit("header"))
            .when(F.col("ts").isNull(), F.lit(BAD_TIME))
            .when(F.col("measure").isNull(), F.lit(BAD_MEASURE)),
        )
    )


def valid_readings(raw: DataFrame, feed: Feed) -> DataFrame:
    """Typed readings: key, ``ts``, measure as BIGINT, ``file_name``, ``received_at``."""
    return (
        classify(raw, feed)
        .where(F.col("reason").isNull())
        .select(
            feed.key().alias(feed.key_name),
            "ts",
            F.col("measure").alias(feed.measure),
            "file_name",
            "received_at",
        )
    )


def distinct_valid_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """The raw columns, ``ts`` and ``measure`` of valid rows; exact repeated rows (equal in every
    raw column) count once.

    Validity depends only on the row itself, so rows are validated first and
    only valid rows take part in the de-duplicating shuffle.
    """
    valid = classify(raw, feed).where(F.col("reason").isNull()).drop("reason")
    return dealt_by(valid, *feed.raw_columns()).dropDuplicates(feed.raw_columns())


def distinct_valid_readings(raw: DataFrame, feed: Feed) -> DataFrame:
    """:func:`valid_readings` with exact repeated rows counted once, see :func:`distinct_valid_rows`."""
    return distinct_valid_rows(raw, feed).select(
        feed.key().alias(feed.key_name),
        "ts",
        F.col("measure").alias(feed.measure),
        "file_name",
        "received_at",
    )


def quarantined_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Non-header rows that are not valid readings, unchanged, with their reason."""
    return (
        classify(raw, feed)
        .where(F.col("reason").isNotNull() & (F.col("reason") != "header"))
        .select(*feed.raw_columns(), "reason")
    )

