"""Air quality: the highest eight-hour means of each day, and the traffic around episodes
of high carbon monoxide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkgrid.functions.numeric import exact_long, stable_sum
from sparkgrid.functions.text import integer_text, strict_timestamp
from sparkgrid.functions.time import add_hours, hour_start, whole_seconds_between
from sparkgrid.operators import readings
from sparkgrid.plans.readings import SENSOR_READINGS_DEDUP_SQL, latest_versions
from sparkgrid.plans.sql_snippets import POLLUTION_VALID_TIME, int_ok
from sparkgrid.sources.tables import POLLUTION, TRAFFIC, read_table

#: Measures that air quality reports give as eight-hour means, with their columns.
EIGHT_HOUR_MEASURES = {"ozone": "ozone", "co": "co_index"}


def _latest_sql(measure: str, column: str) -> str:
    return f"""
SELECT '{measure}' AS measure, substring(file_name, 14) AS source, CAST(ts_text AS TIMESTAMP) AS ts,
       arg_max(CAST({column} AS BIGINT), (received_at, CAST({column} AS BIGINT))) AS value
FROM pollution_readings WHERE {POLLUTION_VALID_TIME} AND {int_ok(column)} GROUP BY ALL
"""


# --- eight-hour means ----------------------------------------------------------

POLLUTION_EIGHT_HOUR_PEAKS_SQL = f"""
WITH h AS (
  SELECT measure, source, date_trunc('hour', ts) AS hour, SUM(value) / COUNT(*) AS mean
  FROM ({" UNION ALL ".join(_latest_sql(m, c) for m, c in EIGHT_HOUR_MEASURES.items())}) GROUP BY ALL
), e AS (
  SELECT measure, source, hour + to_hours(CAST(k AS INTEGER)) AS hour, AVG(mean) AS mean
  FROM h CROSS JOIN range(8) r(k) GROUP BY ALL HAVING COUNT(*) >= 6
)
SELECT measure, source, CAST(hour AS DATE) AS day, CAST(COUNT(*) AS INTEGER) AS periods, MAX(mean) AS peak
FROM e GROUP BY ALL
"""


def eight_hour_peaks(raw: DataFrame, measures: dict[str, str], least_hours: int = 6) -> DataFrame:
    """(measure, source, day, periods, peak) of the eight-hour means that end within each day.

    An hour's mean weighs the same however many readings it has, and goes to the eight periods
    that hold it; a period counts if ``least_hours`` of its hours have values.  Only hourly means
    are multiplied, so the rows that meet don't grow with the number of readings.
    """
    values = F.array(*(F.struct(F.lit(m).alias("measure"), integer_text(c).alias("value")) for m, c in measures.items()))
    timed = raw.select(POLLUTION.key().alias("source"), strict_timestamp("ts_text", POLLUTION.separator).alias("ts"), "received_at", F.inline(values))
    known = timed.where("ts IS NOT NULL AND value IS NOT NULL")
    latest = readings.dealt_by(known, "measure", "source", "ts").groupBy("measure", "source", "ts").agg(
        F.max(F.struct("received_at", "value")).alias("best")
    )
    mean = F.sum(F.col("best.value").cast("decimal(20,0)")).cast("double") / F.count(F.lit(1))
    hourly = latest.groupBy("measure", "source", hour_start("ts").alias("hour")).agg(mean.alias("mean"))
    periods = (
        hourly.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .groupBy("measure", "source", add_hours("hour", F.col("k")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("hours"), stable_sum("mean").alias("total"))
        .where(F.col("hours") >= least_hours)
    )
    return periods.groupBy("measure", "source", F.to_date("hour").alias("day")).agg(
        F.count(F.lit(1)).cast("int").alias("periods"), F.max(F.col("total") / F.col("hours")).alias("peak")
    )


def pollution_eight_hour_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's highest eight-hour mean of ozone and carbon monoxide on every day."""
    return eight_hour_peaks(read_table(spark, tables_dir, POLLUTION.table), EIGHT_HOUR_MEASURES)


# --- traffic around episodes -----------------------------------------------------

POLLUTION_EPISODE_TRAFFIC_SQL = f"""
WITH c AS (
  SELECT *, lag(ts) OVER w AS prev_ts, lag(value) OVER w AS prev_value
  FROM ({_latest_sql("co", "co_index")}) WINDOW w AS (PARTITION BY source ORDER BY ts)
), n AS (
  SELECT *, SUM(CASE WHEN prev_value >= 150 AND ts <= prev_ts + INTERVAL 1800 SECOND THEN 0 ELSE 1 END)
            OVER (PARTITION BY source ORDER BY ts) AS episode
  FROM c WHERE value >= 150
), e AS (
  SELECT source, MIN(ts) AS episode_start, MAX(ts) AS episode_end, COUNT(*) AS readings, MAX(value) AS peak
  FROM n GROUP BY source, episode
), t AS (
  SELECT ts, SUM(vehicle_count) AS total FROM ({SENSOR_READINGS_DEDUP_SQL}) GROUP BY ts
)
SELECT source, episode_start, episode_end, readings, peak, CAST(COALESCE(SUM(total), 0) AS BIGINT) AS vehicles
FROM e LEFT JOIN t ON t.ts BETWEEN episode_start - INTERVAL 1 HOUR AND episode_end
GROUP BY ALL
"""


def high_episodes(counted: DataFrame, measure: str, least: int, most_gap: int) -> DataFrame:
    """(source, episode_start, episode_end, readings, peak) of each longest run of high readings.

    ``counted`` has one row for each source and time.  A run ends before a lower reading and
    before a silence of over ``most_gap`` seconds, which must be under a day.  Runs are found
    within each source's days first; those that touch midnight are then joined, so that no
    task holds all readings of a source.
    """
    by_day = Window.partitionBy("source", "day").orderBy("ts")
    high = F.col(measure) >= least
    near = F.lag(high).over(by_day) & (whole_seconds_between(F.lag("ts").over(by_day), "ts") <= most_gap)
    marked = counted.withColumn("day", F.to_date("ts")).withColumns({
        "starts": (high & ~F.coalesce(near, F.lit(False))).cast("int"),
        "opens": F.lag("ts").over(by_day).isNull(),
        "closes": F.lead("ts").over(by_day).isNull(),
    })
    runs = marked.withColumn("run", F.sum("starts").over(by_day)).where(high).groupBy("source", "day", "run").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"), F.max(measure).alias("top"),
        F.max("opens").alias("opens"), F.max("closes").alias("closes"),
    )
    by_source = Window.partitionBy("source").orderBy("first")
    goes_on = F.col("opens") & F.lag("closes").over(by_source) & (whole_seconds_between(F.lag("last").over(by_source), "first") <= most_gap)
    joined = runs.withColumn("fresh", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    return joined.withColumn("episode", F.sum("fresh").over(by_source)).groupBy("source", "episode").agg(
        F.min("first").alias("episode_start"), F.max("last").alias("episode_end"),
        F.sum("n").alias("readings"), F.max("top").alias("peak"),
    ).drop("episode")


def totals_between(spans: DataFrame, start: str, end: str, amounts: DataFrame, name: str) -> DataFrame:
    """Each span with the exact total of the (ts, amount) rows from ``start`` to ``end``, both included.

    Times are whole seconds.  A span's total is the running total at its end less that just
    before its start.  The running total is kept for seconds with amounts and for the spans' own
    edges: at most 86,400 rows a day, summed up within each day, plus one row for each day.
    """
    before = F.timestamp_add("SECOND", F.lit(-1), F.col(start))
    zero = F.lit(0).cast("decimal(38,0)")
    edges = spans.select(F.explode(F.array(before, F.col(end))).alias("ts"), zero.alias("amount"))
    seconds = amounts.select("ts", F.col("amount").cast("decimal(20,0)")).unionByName(edges).groupBy("ts").agg(
        F.sum("amount").cast("decimal(38,0)").alias("amount")
    ).withColumn("day", F.to_date("ts"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = seconds.groupBy("day").agg(F.sum("amount").alias("amount")).select(
        "day", F.coalesce(F.sum("amount").over(earlier), zero).alias("earlier")
    )
    so_far = F.sum("amount").over(Window.partitionBy("day").orderBy("ts")) + F.col("earlier")
    running = seconds.join(days, "day").select("ts", so_far.alias("so_far"))
    at_start = running.select(F.col("ts").alias("before_"), F.col("so_far").alias("less_"))
    at_end = running.select(F.col("ts").alias(end), F.col("so_far").alias("full_"))
    found = spans.withColumn("before_", before).join(at_start, "before_").join(at_end, end)
    return found.select(*spans.columns, exact_long(F.col("full_") - F.col("less_"), name).alias(name))


def pollution_episode_traffic(spark: SparkSession, tables_dir: str, least: int = 150, most_gap: int = 1800) -> DataFrame:
    """City traffic during every episode of high carbon monoxide at a station, and in the hour before it."""
    pollution = readings.valid_readings(read_table(spark, tables_dir, POLLUTION.table), POLLUTION)
    traffic = readings.valid_readings(read_table(spark, tables_dir, TRAFFIC.table), TRAFFIC)
    episodes = high_episodes(latest_versions(pollution, "source", "co_index"), "co_index", least, most_gap)
    amounts = latest_versions(traffic).select("ts", F.col("vehicle_count").alias("amount"))
    spans = episodes.withColumn("from", add_hours("episode_start", -1))
    return totals_between(spans, "from", "episode_end", amounts, "vehicles").drop("from")
