"""Sensor feed queries: slot totals and their top-1, daily averages, date-range
extracts, typed ingest with quarantine, and text exports.

Traffic rows carry their sensor in ``report_id``; pollution rows only in the
file name, whose tail after 13 characters is the source key.  The default slot
is 08:00-08:59 in August 2014.
"""

from __future__ import annotations

from calendar import monthrange

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgrid.functions.numeric import exact_sum
from sparkgrid.functions.text import integer_text, slot_pattern, source_key
from sparkgrid.operators import readings, slots
from sparkgrid.plans.sql_snippets import (
    POLLUTION_VALID_TIME,
    TRAFFIC_VALID_TIME,
    decimal_value,
    int_ok,
    lenient_time,
)
from sparkgrid.sources import sinks
from sparkgrid.sources.tables import POLLUTION, SCHEMAS, TRAFFIC, Feed, read_table
from sparkgrid.sources.text import file_headers, read_header_csv, read_positional_csv

MONTH = "2014-08"
HOUR = 8
AUGUST = ("2014-08-01 00:00:00", "2014-08-31 23:59:59")


def _traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRAFFIC.table)


def _pollution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POLLUTION.table)


def load_raw(spark: SparkSession, path: str | list[str], feed: Feed, input_format: str = "parquet") -> DataFrame:
    """Raw feed rows from a parquet table or from the sensor CSV files themselves.

    ``csv`` files are split at every comma and ``quoted-csv`` files outside quotes, both by
    position.  ``titled-csv`` files name their columns in their first line, in any order; each
    file's header comes back as one row of titles in the feed's own order.
    """
    if input_format == "parquet":
        return spark.read.schema(read_schema(feed)).parquet(*([path] if isinstance(path, str) else path))
    never = F.lit(None).cast("timestamp_ntz").alias("received_at")
    if input_format in ("csv", "quoted-csv"):
        return read_positional_csv(spark, path, list(feed.fields), input_format == "quoted-csv").select("*", never)
    if input_format == "titled-csv":
        titles = [feed.header_time if f == "ts_text" else f for f in feed.fields]
        rows = read_header_csv(spark, path, titles).toDF(*feed.fields, "file_name")
        headers = file_headers(spark, path).select(*(F.lit(t).alias(f) for t, f in zip(titles, feed.fields)), "file_name")
        return rows.unionByName(headers).select("*", never)
    raise ValueError(f"unknown input format {input_format!r}")


def read_schema(feed: Feed):
    return SCHEMAS[feed.table]


# --- slot totals and top-1 -------------------------------------------------

SENSOR_SLOT_TOTALS_SQL = f"""
SELECT report_id, CAST(SUM(CAST(vehicle_count AS BIGINT)) AS BIGINT) AS total
FROM traffic_readings
WHERE regexp_full_match(ts_text, '2014-08-..T08:..:..') AND {int_ok('vehicle_count')}
GROUP BY report_id
"""

SENSOR_SLOT_TOTALS_SEPTEMBER_SQL = SENSOR_SLOT_TOTALS_SQL.replace("2014-08-..", "2014-09-..")

BUSIEST_TRAFFIC_SENSOR_SQL = f"""
WITH t AS ({SENSOR_SLOT_TOTALS_SQL}),
b AS (SELECT report_id, total FROM t WHERE total > 0 ORDER BY total DESC, report_id LIMIT 1)
SELECT COALESCE((SELECT report_id FROM b), '') AS report_id,
       CAST(COALESCE((SELECT total FROM b), 0) AS BIGINT) AS total
"""

TOP10_SENSORS_SLOT_SQL = f"""
WITH t AS ({SENSOR_SLOT_TOTALS_SQL})
SELECT CAST(row_number() OVER (ORDER BY total DESC, report_id) AS INTEGER) AS rank, report_id, total
FROM t ORDER BY total DESC, report_id LIMIT 10
"""

SOURCE_SLOT_TOTALS_SQL = f"""
SELECT substring(file_name, 14) AS source, CAST(SUM(CAST(co_index AS BIGINT)) AS BIGINT) AS total
FROM pollution_readings
WHERE regexp_full_match(ts_text, '2014-08-.. 08:..:..') AND {int_ok('co_index')}
GROUP BY 1
"""

MOST_POLLUTED_SOURCE_SQL = f"""
WITH t AS ({SOURCE_SLOT_TOTALS_SQL}),
b AS (SELECT source, total FROM t WHERE total > 0 ORDER BY total DESC, source LIMIT 1)
SELECT COALESCE((SELECT source FROM b), '') AS source,
       CAST(COALESCE((SELECT total FROM b), 0) AS BIGINT) AS total
"""


def sensor_slot_totals(spark: SparkSession, tables_dir: str, month: str = MONTH, hour: int = HOUR) -> DataFrame:
    """Vehicle total of every traffic sensor in one slot (default August 2014, 08h)."""
    return slots.slot_totals(_traffic(spark, tables_dir), TRAFFIC, month, hour)


def sensor_slot_totals_september(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot totals per traffic sensor for September 2014, 08:00-08:59."""
    return sensor_slot_totals(spark, tables_dir, "2014-09", HOUR)


def busiest_traffic_sensor(spark: SparkSession, tables_dir: str, month: str = MONTH, hour: int = HOUR) -> DataFrame:
    """The traffic sensor with the highest vehicle total in the slot, as one row."""
    return slots.top_group(sensor_slot_totals(spark, tables_dir, month, hour), "report_id", "total")


def top10_sensors_slot(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten sensors with the highest slot totals, ranked 1 to 10."""
    return slots.top_k(sensor_slot_totals(spark, tables_dir), "report_id", "total", k)


def source_slot_totals(spark: SparkSession, tables_dir: str, month: str = MONTH, hour: int = HOUR) -> DataFrame:
    """Carbon monoxide total of every pollution source (file name tail) in the slot."""
    return slots.slot_totals(_pollution(spark, tables_dir), POLLUTION, month, hour)


def most_polluted_source(spark: SparkSession, tables_dir: str, month: str = MONTH, hour: int = HOUR) -> DataFrame:
    """The pollution source with the highest carbon monoxide total in the slot."""
    return slots.top_group(source_slot_totals(spark, tables_dir, month, hour), "source", "total")


def run_top_sensor_job(
    spark: SparkSession,
    input_path: str | list[str],
    output_path: str,
    feed: Feed = TRAFFIC,
    input_format: str = "parquet",
    month: str = MONTH,
    hour: int = HOUR,
) -> None:
    """Top-1 job: read rows, set aside slot rows with a non-integer measure under
    ``<output>/quarantine``, and write ``key<TAB>total`` to ``<output>/result``.

    An existing output location is refused before any work starts.
    """
    sinks.refuse_existing(spark, output_path)
    raw = load_raw(spark, input_path, feed, input_format)
    slots.slot_rejects(raw, feed, month, hour).write.mode("errorifexists").parquet(
        f"{output_path}/quarantine"
    )
    best = slots.top_group(slots.slot_totals(raw, feed, month, hour), feed.key_name, "total")
    sinks.write_lines(sinks.key_value_lines(best, feed.key_name, "total"), f"{output_path}/result")


# --- slot filters -----------------------------------------------------------

TRAFFIC_SLOT_FILTER_SQL = """
SELECT * FROM traffic_readings WHERE regexp_full_match(ts_text, '2014-08-..T08:..:..')
"""
POLLUTION_SLOT_FILTER_SQL = """
SELECT * FROM pollution_readings WHERE regexp_full_match(ts_text, '2014-08-.. 08:..:..')
"""


def traffic_slot_filter(spark: SparkSession, tables_dir: str, month: str = MONTH, hour: int = HOUR) -> DataFrame:
    """Raw traffic rows in the (month, hour) slot by timestamp text, unchanged."""
    return slots.slot_rows(_traffic(spark, tables_dir), TRAFFIC, month, hour)


def pollution_slot_filter(spark: SparkSession, tables_dir: str, month: str = MONTH, hour: int = HOUR) -> DataFrame:
    """Raw pollution rows in the (month, hour) slot by timestamp text, unchanged."""
    return slots.slot_rows(_pollution(spark, tables_dir), POLLUTION, month, hour)


# --- typed ingest -----------------------------------------------------------

TRAFFIC_READINGS_INGEST_SQL = f"""
SELECT report_id, CAST(ts_text AS TIMESTAMP) AS ts, CAST(vehicle_count AS BIGINT) AS vehicle_count,
       file_name, received_at
FROM traffic_readings
WHERE ts_text <> 'TIMESTAMP' AND {TRAFFIC_VALID_TIME} AND {int_ok('vehicle_count')}
"""

POLLUTION_READINGS_INGEST_SQL = f"""
SELECT substring(file_name, 14) AS source, CAST(ts_text AS TIMESTAMP) AS ts,
       CAST(co_index AS BIGINT) AS co_index, file_name, received_at
FROM pollution_readings
WHERE ts_text <> 'timestamp' AND {POLLUTION_VALID_TIME} AND {int_ok('co_index')}
"""

COMBINED_SENSOR_FEED_SQL = f"""
SELECT 'traffic' AS feed, report_id AS sensor, ts, vehicle_count AS reading, file_name
FROM ({TRAFFIC_READINGS_INGEST_SQL})
UNION ALL
SELECT 'pollution' AS feed, source AS sensor, ts, co_index AS reading, file_name
FROM ({POLLUTION_READINGS_INGEST_SQL})
"""


def traffic_readings_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid traffic rows as typed readings; header lines dropped, bad rows excluded."""
    return readings.valid_readings(_traffic(spark, tables_dir), TRAFFIC)


def pollution_readings_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pollution rows as typed readings keyed by source."""
    return readings.valid_readings(_pollution(spark, tables_dir), POLLUTION)


def run_ingest_job(
    spark: SparkSession,
    input_path: str | list[str],
    readings_path: str,
    quarantine_path: str,
    feed: Feed = TRAFFIC,
    input_format: str = "parquet",
    mode: str = "errorifexists",
) -> None:
    """Write valid rows to a typed readings table and rejected rows, with their
    reason, to a quarantine table.  Both come from one scan per output."""
    raw = load_raw(spark, input_path, feed, input_format)
    readings.valid_readings(raw, feed).write.mode(mode).parquet(readings_path)
    readings.quarantined_rows(raw, feed).write.mode(mode).parquet(quarantine_path)


def combined_sensor_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings of both feeds in one layout, tagged by feed (bag union)."""
    t = traffic_readings_ingest(spark, tables_dir).select(
        F.lit("traffic").alias("feed"),
        F.col("report_id").alias("sensor"),
        "ts",
        F.col("vehicle_count").alias("reading"),
        "file_name",
    )
    p = pollution_readings_ingest(spark, tables_dir).select(
        F.lit("pollution").alias("feed"),
        F.col("source").alias("sensor"),
        "ts",
        F.col("co_index").alias("reading"),
        "file_name",
    )
    return t.unionByName(p)


# --- source keys ------------------------------------------------------------

POLLUTION_SOURCE_KEYS_SQL = """
SELECT file_name, substring(file_name, 14) AS source, COUNT(*) AS rows
FROM pollution_readings GROUP BY file_name
"""


def pollution_source_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pollution file with its source key and row count (headers included)."""
    return (
        _pollution(spark, tables_dir)
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("file_name", source_key("file_name").alias("source"), "rows")
    )


# --- daily slot averages ----------------------------------------------------

TRAFFIC_DAILY_SLOT_AVERAGE_SQL = f"""
SELECT file_name,
       floor(COALESCE(SUM(CASE WHEN regexp_full_match(ts_text, '2014-08-..T08:..:..')
                               THEN {decimal_value('vehicle_count')} END), 0) / 31 * 100 + 0.5) / 100 AS average
FROM traffic_readings GROUP BY file_name
"""

POLLUTION_DAILY_SLOT_AVERAGE_SQL = f"""
SELECT file_name,
       floor(COALESCE(SUM(CASE WHEN regexp_full_match(ts_text, '2014-08-.. 08:..:..')
                               THEN {decimal_value('co_index')} END), 0) / 31 * 100 + 0.5) / 100 AS average
FROM pollution_readings GROUP BY file_name
"""

HIGHEST_AVERAGE_TRAFFIC_FILE_SQL = f"""
WITH t AS ({TRAFFIC_DAILY_SLOT_AVERAGE_SQL}),
b AS (SELECT file_name, average FROM t WHERE average > 0 ORDER BY average DESC, file_name LIMIT 1)
SELECT COALESCE((SELECT file_name FROM b), '') AS file_name,
       CAST(COALESCE((SELECT average FROM b), 0.0) AS DOUBLE) AS average
"""

HIGHEST_AVERAGE_POLLUTION_FILE_SQL = HIGHEST_AVERAGE_TRAFFIC_FILE_SQL.replace(
    TRAFFIC_DAILY_SLOT_AVERAGE_SQL, POLLUTION_DAILY_SLOT_AVERAGE_SQL
)


def traffic_daily_slot_average(spark: SparkSession, tables_dir: str, days: int = 31) -> DataFrame:
    """Mean daily 08:00-08:59 vehicle total per traffic file over August 2014."""
    return slots.period_average(_traffic(spark, tables_dir), TRAFFIC, MONTH, HOUR, days)


def pollution_daily_slot_average(spark: SparkSession, tables_dir: str, days: int = 31) -> DataFrame:
    """Mean daily 08:00-08:59 carbon monoxide total per pollution file over August 2014."""
    return slots.period_average(_pollution(spark, tables_dir), POLLUTION, MONTH, HOUR, days)


def highest_average_traffic_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The traffic file with the highest mean daily slot total."""
    return slots.top_group(traffic_daily_slot_average(spark, tables_dir), "file_name", "average", 0.0)


def highest_average_pollution_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pollution file with the highest mean daily slot total."""
    return slots.top_group(pollution_daily_slot_average(spark, tables_dir), "file_name", "average", 0.0)


def run_daily_average_job(
    spark: SparkSession,
    input_path: str | list[str],
    output_path: str,
    feed: Feed = TRAFFIC,
    input_format: str = "parquet",
    month: str = MONTH,
    hour: int = HOUR,
    days: int | None = None,
) -> None:
    """Write one ``file_name,average`` line per file; totals are divided by ``days``, by
    default those of the month."""
    raw = load_raw(spark, input_path, feed, input_format)
    days = days or monthrange(*map(int, month.split("-")))[1]
    avg = slots.period_average(raw, feed, month, hour, days)
    sinks.write_lines(sinks.key_value_lines(avg, "file_name", "average", ","), output_path)


# --- date-range extracts ----------------------------------------------------

TRAFFIC_AUGUST_EXTRACT_SQL = f"""
SELECT * FROM traffic_readings
WHERE ts_text <> 'TIMESTAMP'
  AND {lenient_time()} BETWEEN TIMESTAMP '2014-08-01 00:00:00' AND TIMESTAMP '2014-08-31 23:59:59'
"""

POLLUTION_DATE_RANGE_EXTRACT_SQL = f"""
SELECT * FROM pollution_readings
WHERE ts_text <> 'timestamp'
  AND {lenient_time()} BETWEEN TIMESTAMP '2014-08-01 00:00:00' AND TIMESTAMP '2014-08-31 23:59:59'
"""

TRAFFIC_FILE_MANIFEST_SQL = f"""
SELECT file_name,
       COUNT(*) FILTER (WHERE ts_text <> 'TIMESTAMP') AS rows,
       COUNT(*) FILTER (WHERE ts_text <> 'TIMESTAMP' AND {lenient_time()}
                        BETWEEN TIMESTAMP '2014-08-01 00:00:00' AND TIMESTAMP '2014-08-31 23:59:59') AS kept,
       COUNT(*) FILTER (WHERE ts_text <> 'TIMESTAMP' AND {lenient_time()} IS NULL) AS rejected
FROM traffic_readings GROUP BY file_name
"""


def traffic_august_extract(spark: SparkSession, tables_dir: str, lo: str = AUGUST[0], hi: str = AUGUST[1]) -> DataFrame:
    """Traffic rows dated within August 2014 (parsed time, inclusive range), unchanged."""
    kept, _ = slots.range_extract(_traffic(spark, tables_dir), TRAFFIC, lo, hi)
    return kept


def pollution_date_range_extract(spark: SparkSession, tables_dir: str, lo: str = AUGUST[0], hi: str = AUGUST[1]) -> DataFrame:
    """Pollution rows dated within ``[lo, hi]`` (parsed time), unchanged."""
    kept, _ = slots.range_extract(_pollution(spark, tables_dir), POLLUTION, lo, hi)
    return kept


def traffic_file_manifest(spark: SparkSession, tables_dir: str, lo: str = AUGUST[0], hi: str = AUGUST[1]) -> DataFrame:
    """Every traffic file with its data rows, rows in range and rows whose time does not parse."""
    return slots.range_manifest(_traffic(spark, tables_dir), TRAFFIC, lo, hi)


def run_range_extract_job(
    spark: SparkSession,
    input_path: str | list[str],
    output_path: str,
    feed: Feed = TRAFFIC,
    lo: str = AUGUST[0],
    hi: str = AUGUST[1],
    input_format: str = "parquet",
) -> None:
    """Cut a feed down to a date range.

    Writes ``<output>/files/file_name=<name>/`` CSV parts with the file's own header line
    first, ``<output>/quarantine`` with rows whose time does not parse, and
    ``<output>/manifest`` listing every input file with rows read and kept,
    including files with none kept.
    """
    sinks.refuse_existing(spark, output_path)
    write_range_extract(load_raw(spark, input_path, feed, input_format), output_path, feed, lo, hi)


def write_range_extract(raw: DataFrame, output_path: str, feed: Feed, lo: str, hi: str) -> None:
    """Write the extract, quarantine and manifest of :func:`run_range_extract_job` for raw rows."""
    kept, rejected = slots.range_extract(raw, feed, lo, hi)
    is_header = readings.is_header(feed)
    headers = raw.where(is_header).select(*feed.fields, "file_name").distinct()
    files = kept.select(*feed.fields, "file_name").unionByName(headers)
    sinks.write_per_source(files, list(feed.fields), is_header, f"{output_path}/files")
    rejected.write.parquet(f"{output_path}/quarantine")
    slots.range_manifest(raw, feed, lo, hi).write.parquet(f"{output_path}/manifest")


# --- text export ------------------------------------------------------------

SENSOR_TOTALS_TEXT_EXPORT_SQL = f"""
SELECT report_id || chr(9) || CAST(total AS VARCHAR) AS line FROM ({SENSOR_SLOT_TOTALS_SQL})
"""


def sensor_totals_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot totals per sensor as ``report_id<TAB>total`` text lines."""
    return sinks.key_value_lines(sensor_slot_totals(spark, tables_dir), "report_id", "total")


def run_sensor_totals_export(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write the slot totals as text lines, refusing an existing output."""
    sinks.write_lines(sensor_totals_text_export(spark, tables_dir), output_path)


# --- every month and hour ---------------------------------------------------

MONTHLY_HOURLY_BUSIEST_SENSOR_SQL = f"""
WITH slots AS (
  SELECT m.month, CAST(h.hour AS INTEGER) AS hour
  FROM (VALUES ('2014-08'), ('2014-09')) m(month), range(24) h(hour)
), rows AS (
  SELECT substring(ts_text, 1, 7) AS month, CAST(substring(ts_text, 12, 2) AS INTEGER) AS hour,
         report_id, CAST(vehicle_count AS BIGINT) AS c
  FROM traffic_readings
  WHERE regexp_full_match(ts_text, '(2014-08|2014-09)-..T(0[0-9]|1[0-9]|2[0-3]):..:..')
    AND {int_ok('vehicle_count')}
), t AS (
  SELECT month, hour, report_id, SUM(c) AS total FROM rows GROUP BY ALL
), w AS (
  SELECT month, hour, report_id, total,
         row_number() OVER (PARTITION BY month, hour ORDER BY total DESC, report_id) AS rn
  FROM t WHERE total > 0
)
SELECT s.month, s.hour, COALESCE(w.report_id, '') AS report_id, CAST(COALESCE(w.total, 0) AS BIGINT) AS total
FROM slots s LEFT JOIN w ON s.month = w.month AND s.hour = w.hour AND w.rn = 1
"""


def monthly_hourly_busiest_sensor(
    spark: SparkSession, tables_dir: str, months: tuple[str, ...] = ("2014-08", "2014-09")
) -> DataFrame:
    """For every (month, hour of day) slot, the sensor with the highest vehicle total.

    One pass assigns each row to its slot from the time text; totals per
    (month, hour, sensor) aggregate partially, then the winner per slot is one
    more small aggregate.  Slots without a positive total give ``('', 0)``.
    """
    for m in months:
        slot_pattern(m, 0, "T")
    alternatives = "|".join(months)
    pattern = r"\A(" + alternatives + r")-..T(0[0-9]|1[0-9]|2[0-3]):..:..\z"
    raw = _traffic(spark, tables_dir)
    counted = raw.where(F.col("ts_text").rlike(pattern)).select(
        F.regexp_extract("ts_text", pattern, 1).alias("month"),
        F.regexp_extract("ts_text", pattern, 2).cast("int").alias("hour"),
        "report_id",
        integer_text("vehicle_count").alias("c"),
    ).where(F.col("c").isNotNull())
    totals = counted.groupBy("month", "hour", "report_id").agg(exact_sum("c").alias("total"))
    winners = slots.top_group_per(totals, ["month", "hour"], "report_id", "total")
    grid = spark.createDataFrame([(m,) for m in months], "month string").select(
        "month", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    return grid.join(winners, ["month", "hour"], "left").select(
        "month",
        F.col("hour").cast("int").alias("hour"),
        F.coalesce("report_id", F.lit("")).alias("report_id"),
        F.coalesce("total", F.lit(0).cast("bigint")).alias("total"),
    )


# --- daily slot totals over the span ----------------------------------------

SENSOR_DAILY_SLOT_TOTALS_SQL = f"""
SELECT report_id, CAST(CAST(ts_text AS TIMESTAMP) AS DATE) AS day,
       CAST(SUM(CAST(vehicle_count AS BIGINT)) AS BIGINT) AS total, COUNT(*) AS readings
FROM traffic_readings
WHERE ts_text <> 'TIMESTAMP' AND {TRAFFIC_VALID_TIME} AND {int_ok('vehicle_count')}
  AND hour(CAST(ts_text AS TIMESTAMP)) = 8
GROUP BY 1, 2
"""


def sensor_daily_slot_totals(spark: SparkSession, tables_dir: str, hour: int = HOUR) -> DataFrame:
    """Per traffic sensor and day, the total and count of valid readings in the hour."""
    valid = traffic_readings_ingest(spark, tables_dir)
    return (
        valid.where(F.hour("ts") == hour)
        .groupBy("report_id", F.to_date("ts").alias("day"))
        .agg(exact_sum("vehicle_count").alias("total"), F.count(F.lit(1)).alias("readings"))
    )

