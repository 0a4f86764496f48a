"""Traffic reading quality and time-series queries: cleaning of re-sends,
per-file quality counts, outage gaps, lateness, hourly profiles, the
traffic-pollution comparison, and sketch-based summaries.

Valid traffic readings are non-header rows whose time is exactly
``yyyy-MM-ddTHH:mm:ss`` on a real date and whose count is an optional minus
sign and digits within 64 bits.  Where a query counts exact repeated rows once,
whole raw rows are de-duplicated before validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkgrid.functions.numeric import exact_long, exact_sum
from sparkgrid.functions.text import full_match, integer_text, strict_timestamp
from sparkgrid.functions.time import add_hours, hour_start, micros_between
from sparkgrid.operators import readings, timeline
from sparkgrid.operators.slots import slot_rows
from sparkgrid.plans.sql_snippets import POLLUTION_VALID_TIME, TRAFFIC_VALID_TIME, int_ok
from sparkgrid.sources.tables import POLLUTION, TRAFFIC, read_table


def _traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRAFFIC.table)


def _pollution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POLLUTION.table)


def _valid(spark: SparkSession, tables_dir: str, distinct: bool = False) -> DataFrame:
    raw = _traffic(spark, tables_dir)
    if distinct:
        return readings.distinct_valid_readings(raw, TRAFFIC)
    return readings.valid_readings(raw, TRAFFIC)


_VALID_TRAFFIC = f"""
SELECT *, CAST(ts_text AS TIMESTAMP) AS ts, CAST(vehicle_count AS BIGINT) AS c
FROM traffic_readings
WHERE ts_text <> 'TIMESTAMP' AND {TRAFFIC_VALID_TIME} AND {int_ok('vehicle_count')}
"""
_VALID_TRAFFIC_DISTINCT = _VALID_TRAFFIC.replace("FROM traffic_readings", "FROM (SELECT DISTINCT * FROM traffic_readings)")
_VALID_POLLUTION_DISTINCT = f"""
SELECT *, CAST(ts_text AS TIMESTAMP) AS ts, CAST(co_index AS BIGINT) AS c
FROM (SELECT DISTINCT * FROM pollution_readings)
WHERE ts_text <> 'timestamp' AND {POLLUTION_VALID_TIME} AND {int_ok('co_index')}
"""

# --- cleaning re-sends ------------------------------------------------------

SENSOR_READINGS_DEDUP_SQL = f"""
SELECT report_id, ts, arg_max(c, (received_at, c)) AS vehicle_count, MAX(received_at) AS received_at,
       COUNT(*) AS versions
FROM ({_VALID_TRAFFIC}) GROUP BY report_id, ts
"""


def latest_versions(valid: DataFrame, key: str = "report_id", measure: str = "vehicle_count") -> DataFrame:
    """One row per (key, ts): the latest received version, ties to the larger measure.

    A ``max`` over ``(received_at, measure)`` structs aggregates partially, so
    repeated versions never meet as a group.
    """
    return valid.groupBy(key, "ts").agg(
        F.max(F.struct("received_at", measure)).alias("best"),
        F.count(F.lit(1)).alias("versions"),
    ).select(key, "ts", F.col(f"best.{measure}").alias(measure), F.col("best.received_at").alias("received_at"), "versions")


def sensor_readings_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean traffic readings: per (sensor, time) the latest received version."""
    return latest_versions(_valid(spark, tables_dir))


# --- totals as they were known ------------------------------------------------

DAILY_TOTAL_REVISIONS_SQL = f"""
WITH v AS (SELECT *, CAST(ts AS DATE) AS day, CAST(received_at AS DATE) AS arrived FROM ({_VALID_TRAFFIC})),
k AS (SELECT DISTINCT day, arrived AS known_on FROM v),
best AS (
  SELECT k.day, known_on, report_id, ts, arg_max(c, (received_at, c)) AS c
  FROM k JOIN v ON v.day = k.day AND arrived <= known_on GROUP BY ALL
)
SELECT day, known_on, COUNT(*) AS readings, CAST(SUM(c) AS BIGINT) AS total FROM best GROUP BY ALL
"""


def total_revisions(valid: DataFrame) -> DataFrame:
    """(day, known_on, readings, total): each day's total as it was known after each day of arrivals.

    A reading's latest version of an arrival day adds what it differs from the version before,
    so every version is read once, and running sums hold one row for each day and arrival day.
    """
    arrived = valid.groupBy("report_id", "ts", F.to_date("received_at").alias("known_on")).agg(
        F.max(F.struct("received_at", "vehicle_count")).alias("best")
    )
    count = F.col("best.vehicle_count").cast("decimal(20,0)")
    before = F.lag(count).over(Window.partitionBy("report_id", "ts").orderBy("known_on"))
    changes = arrived.select(
        F.to_date("ts").alias("day"), "known_on", before.isNull().cast("long").alias("fresh"),
        (count - F.coalesce(before, F.lit(0))).alias("change"),
    )
    so_far = Window.partitionBy("day").orderBy("known_on")
    return changes.groupBy("day", "known_on").agg(F.sum("fresh").alias("fresh"), F.sum("change").alias("change")).select(
        "day", "known_on", F.sum("fresh").over(so_far).alias("readings"),
        exact_long(F.sum("change").over(so_far), "a day's total").alias("total"),
    )


def daily_total_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's city-wide vehicle total changed as late and corrected readings arrived."""
    return total_revisions(_valid(spark, tables_dir))


# --- per-file quality -------------------------------------------------------

SENSOR_DATA_QUALITY_REPORT_SQL = f"""
WITH r AS (
  SELECT *, ts_text = 'TIMESTAMP' AS hdr,
         CASE WHEN {TRAFFIC_VALID_TIME} THEN CAST(ts_text AS TIMESTAMP) END AS ts
  FROM traffic_readings
)
SELECT file_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE hdr) AS headers,
       COUNT(*) FILTER (WHERE NOT hdr AND ts IS NULL) AS bad_time,
       COUNT(*) FILTER (WHERE NOT hdr AND ts IS NOT NULL AND NOT regexp_full_match(vehicle_count, '-?[0-9]+')) AS bad_count,
       COUNT(*) - COUNT(DISTINCT (state, travel_time_mean, speed_mean, segment_ref, travel_time_median, ts_text,
                                  vehicle_count, entry_seq, report_id, received_at)) AS exact_repeats,
       COUNT(*) FILTER (WHERE ts IS NOT NULL AND received_at > ts + INTERVAL 1 HOUR) AS late,
       COUNT(*) FILTER (WHERE NOT hdr AND file_name <> 'trafficData' || report_id || '.csv') AS foreign
FROM r GROUP BY file_name
"""


def sensor_data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per traffic file: rows, header lines, bad times, bad counts, exact repeats,
    late rows (arrived over an hour after their time) and rows filed under
    another sensor's file.

    Identical rows are first grouped with their multiplicity (every column is
    the key), so each measure is computed once per distinct row and weighted.
    """
    raw = _traffic(spark, tables_dir)
    groups = readings.dealt_by(raw, *TRAFFIC.raw_columns()).groupBy(*TRAFFIC.raw_columns()).agg(F.count(F.lit(1)).alias("c"))
    hdr = readings.is_header(TRAFFIC)
    ts = strict_timestamp("ts_text", TRAFFIC.separator)
    c = F.col("c")

    def weighted(cond):
        return F.sum(F.when(cond, c).otherwise(F.lit(0))).cast("long")

    return groups.groupBy("file_name").agg(
        F.sum(c).cast("long").alias("rows"),
        weighted(hdr).alias("headers"),
        weighted(~hdr & ts.isNull()).alias("bad_time"),
        weighted(~hdr & ts.isNotNull() & ~full_match("vehicle_count", "-?[0-9]+")).alias("bad_count"),
        F.sum(c - F.lit(1)).cast("long").alias("exact_repeats"),
        weighted(ts.isNotNull() & (micros_between(ts, "received_at") > F.lit(3_600_000_000))).alias("late"),
        weighted(~hdr & (F.col("file_name") != F.concat(F.lit("trafficData"), F.col("report_id"), F.lit(".csv")))).alias(
            "foreign"
        ),
    )


# --- outage gaps and lateness -----------------------------------------------

SENSOR_OUTAGE_GAPS_SQL = f"""
WITH t AS (
  SELECT DISTINCT report_id, CAST(ts_text AS TIMESTAMP) AS ts FROM traffic_readings
  WHERE ts_text <> 'TIMESTAMP' AND {TRAFFIC_VALID_TIME}
), p AS (
  SELECT report_id, lag(ts) OVER (PARTITION BY report_id ORDER BY ts) AS gap_start, ts AS gap_end FROM t
)
SELECT report_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 / 60 AS minutes
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 1800000000
"""


def sensor_outage_gaps(spark: SparkSession, tables_dir: str, min_gap_seconds: float = 1800.0) -> DataFrame:
    """Periods longer than 30 minutes in which a traffic sensor reported nothing."""
    raw = _traffic(spark, tables_dir).where(~readings.is_header(TRAFFIC))
    times = raw.select("report_id", strict_timestamp("ts_text", "T").alias("ts")).where(F.col("ts").isNotNull()).distinct()
    return timeline.gap_minutes(timeline.gaps(times, "report_id", "ts", min_gap_seconds))


LATE_READING_REPORT_SQL = f"""
SELECT report_id, CAST(ts AS DATE) AS day, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late,
       CAST(floor(MAX(epoch_us(received_at) - epoch_us(ts)) / 1e6) AS BIGINT) AS max_lateness_s
FROM ({_VALID_TRAFFIC_DISTINCT}) GROUP BY 1, 2
"""


def late_reading_report(spark: SparkSession, tables_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per sensor and event day: readings, those arriving over an hour late, and the
    largest lateness in whole seconds (rounded down; may be negative)."""
    valid = _valid(spark, tables_dir, distinct=True)
    lateness = micros_between("ts", "received_at")
    return valid.groupBy("report_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(lateness > F.lit(late_after_seconds * 1_000_000)).alias("late"),
        F.floor(F.max(lateness) / F.lit(1_000_000.0)).cast("long").alias("max_lateness_s"),
    )


# --- hourly profiles ----------------------------------------------------------

TRAFFIC_HOURLY_PROFILE_SQL = f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour, COUNT(*) AS readings, CAST(SUM(c) AS BIGINT) AS total,
       SUM(c) / COUNT(*) AS mean
FROM ({_VALID_TRAFFIC_DISTINCT}) GROUP BY 1
"""


def traffic_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of day: distinct valid readings, their vehicle total and mean."""
    valid = _valid(spark, tables_dir, distinct=True)
    return (
        valid.groupBy(F.hour("ts").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"), exact_sum("vehicle_count").alias("total"))
        .withColumn("mean", F.col("total") / F.col("readings"))
    )


TRAFFIC_POLLUTION_HOURLY_SQL = f"""
WITH hours AS (
  SELECT TIMESTAMP '2014-08-01 00:00:00' + to_hours(CAST(h AS BIGINT)) AS hour_start FROM range(1464) t(h)
), t AS (
  SELECT date_trunc('hour', ts) AS hour_start, SUM(c) AS vehicles FROM ({_VALID_TRAFFIC_DISTINCT}) GROUP BY 1
), p AS (
  SELECT date_trunc('hour', ts) AS hour_start, AVG(c) AS co_mean, COUNT(*) AS co_readings
  FROM ({_VALID_POLLUTION_DISTINCT}) GROUP BY 1
)
SELECT hours.hour_start, CAST(COALESCE(t.vehicles, 0) AS BIGINT) AS vehicles, p.co_mean,
       COALESCE(p.co_readings, 0) AS co_readings
FROM hours LEFT JOIN t USING (hour_start) LEFT JOIN p USING (hour_start)
"""


def traffic_pollution_hourly(
    spark: SparkSession, tables_dir: str, first_hour: str = "2014-08-01 00:00:00", hours: int = 1464
) -> DataFrame:
    """For each clock hour of the span: city-wide vehicle total beside the mean
    carbon monoxide index and its reading count (null mean when none)."""
    traffic = _valid(spark, tables_dir, distinct=True)
    pollution = readings.distinct_valid_readings(_pollution(spark, tables_dir), POLLUTION)
    t = traffic.groupBy(hour_start("ts").alias("hour_start")).agg(exact_sum("vehicle_count").alias("vehicles"))
    p = pollution.groupBy(hour_start("ts").alias("hour_start")).agg(
        F.avg("co_index").alias("co_mean"), F.count(F.lit(1)).alias("co_readings")
    )
    grid = spark.range(hours).select(
        add_hours(F.lit(first_hour).cast("timestamp_ntz"), F.col("id").cast("int")).alias("hour_start")
    )
    return (
        grid.join(t, "hour_start", "left")
        .join(p, "hour_start", "left")
        .select(
            "hour_start",
            F.coalesce("vehicles", F.lit(0).cast("long")).alias("vehicles"),
            "co_mean",
            F.coalesce("co_readings", F.lit(0).cast("long")).alias("co_readings"),
        )
    )


def least_squares(df: DataFrame, y: str, x: str, n_name: str) -> DataFrame:
    """Ordinary least squares ``y = intercept + slope * x``: slope, intercept, r2, n.

    All three are null when x is constant; r2 is the squared correlation.
    """
    return df.agg(
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.pow(F.corr(F.col(y), F.col(x)), 2).alias("r2"),
        F.count(F.lit(1)).alias(n_name),
        F.var_pop(F.col(x)).alias("vx"),
    ).select(
        *[F.when(F.col("vx") > 0, F.col(c)).alias(c) for c in ("slope", "intercept", "r2")], n_name
    )


TRAFFIC_POLLUTION_REGRESSION_SQL = f"""
WITH h AS ({TRAFFIC_POLLUTION_HOURLY_SQL}) 
SELECT regr_slope(co_mean, vehicles) AS slope, regr_intercept(co_mean, vehicles) AS intercept,
       power(corr(co_mean, vehicles), 2) AS r2, COUNT(*) AS hours
FROM h WHERE co_mean IS NOT NULL
"""


def traffic_pollution_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of hourly carbon monoxide mean on hourly vehicle total."""
    hourly = traffic_pollution_hourly(spark, tables_dir).where(F.col("co_mean").isNotNull())
    return least_squares(hourly.withColumn("v", F.col("vehicles").cast("double")), "co_mean", "v", "hours")


TRAFFIC_SPEED_REGRESSION_SQL = f"""
WITH v AS (SELECT CAST(speed_mean AS DOUBLE) AS speed, CAST(c AS DOUBLE) AS c FROM ({_VALID_TRAFFIC_DISTINCT})
           WHERE regexp_full_match(speed_mean, '[0-9]+'))
SELECT regr_slope(speed, c) AS slope, regr_intercept(speed, c) AS intercept, power(corr(speed, c), 2) AS r2,
       COUNT(*) AS n FROM v
"""


def traffic_speed_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of mean speed on vehicle count over distinct valid readings."""
    timed = _traffic(spark, tables_dir).where(full_match("speed_mean", "[0-9]+"))
    valid = readings.distinct_valid_rows(timed, TRAFFIC)
    data = valid.select(F.col("speed_mean").cast("double").alias("speed"), F.col("measure").cast("double").alias("c"))
    return least_squares(data, "speed", "c", "n")


# --- sketches and shares ------------------------------------------------------

APPROX_DISTINCT_SENSORS_PER_DAY_SQL = f"""
SELECT CAST(ts AS DATE) AS day, COUNT(DISTINCT report_id) AS sensors FROM ({_VALID_TRAFFIC}) GROUP BY 1
"""


def approx_distinct_sensors_per_day(
    spark: SparkSession, tables_dir: str, method: str = "exact", rsd: float = 0.01
) -> DataFrame:
    """Distinct reporting sensors per day.

    ``exact`` counts distinct (day, sensor) pairs in two aggregation steps,
    which stays distributed however many rows a sensor has; ``sketch`` merges
    HyperLogLog++ sketches, cheaper for very many keys but less exact.
    """
    valid = _valid(spark, tables_dir).select(F.to_date("ts").alias("day"), "report_id")
    if method == "exact":
        return valid.distinct().groupBy("day").agg(F.count(F.lit(1)).alias("sensors"))
    return valid.groupBy("day").agg(F.approx_count_distinct("report_id", rsd).cast("long").alias("sensors"))


def approx_slot_median_count(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per sensor, a median count per reading in the August 08:00 slot (rank error
    about 1/accuracy of n) and the exact number of readings.

    The quantile sketch merges partially, so a sensor with most of the rows is
    summarised in every task before the shuffle.
    """
    rows = slot_rows(_traffic(spark, tables_dir), TRAFFIC).select(
        "report_id", integer_text("vehicle_count").alias("c")
    ).where(F.col("c").isNotNull())
    return rows.groupBy("report_id").agg(
        F.percentile_approx("c", 0.5, accuracy).alias("median"), F.count(F.lit(1)).alias("readings")
    )


def approx_hourly_count_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per hour of day, the 10th, 50th and 90th percentile of valid counts (sketch)."""
    valid = _valid(spark, tables_dir)
    q = valid.groupBy(F.hour("ts").cast("int").alias("hour")).agg(
        F.percentile_approx("vehicle_count", [0.1, 0.5, 0.9], accuracy).alias("q"),
        F.count(F.lit(1)).alias("readings"),
    )
    return q.select("hour", *[F.col("q")[k].alias(n) for k, n in enumerate(["p10", "p50", "p90"])], "readings")


APPROX_HEAVY_SENSORS_SQL = f"""
WITH t AS (SELECT report_id, SUM(c) AS total FROM ({_VALID_TRAFFIC}) GROUP BY 1)
SELECT report_id, total / (SELECT SUM(total) FROM t) AS share FROM t
WHERE total / (SELECT SUM(total) FROM t) >= 0.01
"""


def approx_heavy_sensors(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    """Sensors carrying at least ``threshold`` of all valid vehicle counts, with their share.

    Totals per sensor aggregate partially; the grand total is one scalar.
    Shares here are exact, which is within any error bound.
    """
    totals = _valid(spark, tables_dir).groupBy("report_id").agg(exact_sum("vehicle_count").alias("total"))
    grand = totals.agg(F.sum("total")).first()[0] or 0
    if grand <= 0:
        return totals.select("report_id", F.lit(None).cast("double").alias("share")).where(F.lit(False))
    return totals.select("report_id", (F.col("total") / F.lit(float(grand))).alias("share")).where(
        F.col("share") >= threshold
    )


def sensor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions of every traffic sensor, split by silences of over 30 minutes."""
    return timeline.sessions(_valid(spark, tables_dir), "report_id", "ts", "vehicle_count", 1800)
