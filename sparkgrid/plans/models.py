"""Models over the sensor feeds: next-hour traffic forecasts, pollution anomaly
flags and clusters of daily traffic shapes.  All fitting happens in grouped
aggregates or Spark ML, so work is spread by sensor and hour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgrid.functions.numeric import exact_sum
from sparkgrid.functions.text import integer_text
from sparkgrid.functions.time import add_hours, hour_start
from sparkgrid.operators import readings
from sparkgrid.plans.readings import latest_versions
from sparkgrid.session import written
from sparkgrid.sources.tables import POLLUTION, TRAFFIC, read_table


def hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle total per sensor and clock hour, from cleaned readings (latest version
    of each reading, so corrected re-sends replace the first value)."""
    valid = readings.valid_readings(read_table(spark, tables_dir, TRAFFIC.table), TRAFFIC)
    clean = latest_versions(valid)
    return clean.groupBy("report_id", hour_start("ts").alias("hour")).agg(
        exact_sum("vehicle_count").alias("total"), F.count(F.lit(1)).alias("readings")
    )


def traffic_count_forecast(
    spark: SparkSession, tables_dir: str, season_days: int = 7, recent_hours: int = 3, weight: float = 0.7
) -> DataFrame:
    """Forecast each sensor's vehicle total for the hour after its last reported hour.

    The forecast blends a seasonal mean (the same hour of day over the last
    ``season_days`` days) with the mean of the last ``recent_hours`` hours:
    ``weight * seasonal + (1 - weight) * recent``; when one part has no data the
    other is used alone.  Also returns both parts and how many hours fed them.
    """
    hourly = hourly_totals(spark, tables_dir)
    last = hourly.groupBy("report_id").agg(F.max("hour").alias("last_hour"))
    target = last.withColumn("forecast_hour", add_hours("last_hour", 1))
    joined = hourly.join(target, "report_id")
    age_h = F.timestamp_diff("HOUR", F.col("hour"), F.col("forecast_hour"))
    seasonal = (age_h > 0) & (age_h <= season_days * 24) & (age_h % 24 == 0)
    recent = (age_h > 0) & (age_h <= recent_hours)
    parts = joined.groupBy("report_id", "last_hour", "forecast_hour").agg(
        F.avg(F.when(seasonal, F.col("total"))).alias("seasonal_mean"),
        F.count_if(seasonal).alias("seasonal_hours"),
        F.avg(F.when(recent, F.col("total"))).alias("recent_mean"),
        F.count_if(recent).alias("recent_hours"),
    )
    blend = (
        F.when(F.col("seasonal_mean").isNull(), F.col("recent_mean"))
        .when(F.col("recent_mean").isNull(), F.col("seasonal_mean"))
        .otherwise(F.lit(weight) * F.col("seasonal_mean") + F.lit(1 - weight) * F.col("recent_mean"))
    )
    return parts.withColumn("forecast", blend)


#: The measures of a pollution reading.
MEASURES = ("ozone", "particulates", "co_index", "so2_index", "no2_index")


def pollution_anomaly_flags(
    spark: SparkSession, tables_dir: str, threshold: float = 3.5, accuracy: int = 10000
) -> DataFrame:
    """Measures of pollution readings that are far from their station's normal, one per row.

    Normal is the station's median of the measure per hour of day; spread is the median
    absolute deviation (both from mergeable quantile sketches).  A value is flagged when
    its robust score ``0.6745 * |x - median| / MAD`` exceeds ``threshold``; with a zero MAD
    any departure from the median is flagged.  Unreadable values are left out one by one.
    """
    raw = read_table(spark, tables_dir, POLLUTION.table).dropDuplicates(POLLUTION.raw_columns())
    values = F.array(*(F.struct(F.lit(m).alias("measure"), integer_text(m).alias("value")) for m in MEASURES))
    timed = readings.classify(raw, POLLUTION).where(F.col("ts").isNotNull()).select(
        POLLUTION.key().alias("source"), "ts", "file_name", "received_at", F.inline(values)
    )
    valid = timed.where(F.col("value").isNotNull()).withColumn("hod", F.hour("ts"))
    by = ["source", "measure", "hod"]
    med = valid.groupBy(*by).agg(F.percentile_approx("value", 0.5, accuracy).alias("median"))
    dev = valid.join(med, by).withColumn("dev", F.abs(F.col("value") - F.col("median")))
    mad = dev.groupBy(*by).agg(F.percentile_approx("dev", 0.5, accuracy).alias("mad"))
    scored = dev.join(mad, by).withColumn(
        "score",
        F.when(F.col("mad") > 0, F.lit(0.6745) * F.col("dev") / F.col("mad")).otherwise(
            F.when(F.col("dev") > 0, F.lit(float("inf"))).otherwise(F.lit(0.0))
        ),
    )
    return scored.where(F.col("score") > threshold).select(
        "source", "ts", "measure", "value", "median", "mad", "score", "file_name", "received_at"
    )


def sensor_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster traffic sensors by the shape of their hourly profile.

    A sensor's profile is its mean count per reading in each hour of day,
    divided by its overall mean so that busy and quiet sensors with the same
    daily shape fall together (hours without readings count as average).
    K-means runs in Spark ML.  Returns the cluster and the profile's peak hour.
    """
    valid = readings.distinct_valid_readings(read_table(spark, tables_dir, TRAFFIC.table), TRAFFIC).withColumn(
        "hod", F.hour("ts")
    )
    # K-means reads its input many times: 24 rows for each sensor, not the readings.
    per_hour = written(
        valid.groupBy("report_id", "hod").agg(
            F.avg("vehicle_count").alias("m"), F.sum(F.col("vehicle_count").cast("double")).alias("s"), F.count(F.lit(1)).alias("n")
        ),
        "hours",
    )
    overall = per_hour.groupBy("report_id").agg((F.sum("s") / F.sum("n")).alias("overall"), F.sum("n").alias("readings"))
    shaped = per_hour.join(overall, "report_id").withColumn(
        "shape", F.when(F.col("overall") != 0, F.col("m") / F.col("overall")).otherwise(F.lit(1.0))
    )
    hours = list(range(24))
    wide = shaped.groupBy("report_id").pivot("hod", hours).agg(F.first("shape")).fillna(1.0)
    names = [f"h{h:02d}" for h in hours]
    wide = wide.select("report_id", *[F.col(str(h)).alias(n) for h, n in zip(hours, names)])
    features = VectorAssembler(inputCols=names, outputCol="features").transform(wide)
    n_sensors = features.count()
    model = KMeans(k=max(1, min(k, n_sensors)), seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    clustered = model.transform(features)
    peak = F.array_position(
        F.array(*[F.col(n) for n in names]), F.array_max(F.array(*[F.col(n) for n in names]))
    ) - 1
    return clustered.join(overall, "report_id").select(
        "report_id", F.col("cluster").cast("int").alias("cluster"), peak.cast("int").alias("peak_hour"), "readings"
    )
