"""Keyed merge of reading batches into a curated table.

Two layouts are offered.  *Merge on read* (the default) writes each batch once
as a delta and resolves the winning version per key when the table is read,
so a merge is a single write and nothing stored is ever replaced.  *Copy on
write* keeps one current copy of the table, replacing the day partitions a
batch touches.

In copy on write the curated table is partitioned by the calendar day of ``ts``.  Merging a
batch rewrites only the days the batch touches: their stored rows are read
(partition pruning), combined with the batch, reduced to the winning version
per key, written to a scratch copy under the checkpoint folder, and then put
in place with a dynamic partition overwrite.  Each applied batch leaves a
marker, so a rerun skips it; applying a batch twice changes nothing anyway,
because the winner per key is a maximum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgrid.session import path_exists, scratch_path

KEY = ["report_id", "ts"]


def best_versions(rows: DataFrame, measure: str = "vehicle_count") -> DataFrame:
    """Per (report_id, ts) the row with the latest ``received_at``, ties to the larger measure."""
    best = rows.groupBy(*KEY).agg(F.max(F.struct("received_at", measure)).alias("b"))
    return best.select(*KEY, F.col(f"b.{measure}").alias(measure), F.col("b.received_at").alias("received_at"))


class CuratedTable:
    """A keyed table of readings maintained by :meth:`merge`."""

    def __init__(
        self, spark: SparkSession, path: str, measure: str = "vehicle_count", layout: str = "merge_on_read"
    ):
        if layout not in ("copy_on_write", "merge_on_read"):
            raise ValueError(f"unknown layout {layout!r}")
        self.spark = spark
        self.path = path.rstrip("/")
        self.measure = measure
        self.layout = layout

    def delta_path(self, batch_id: str) -> str:
        return f"{self.path}/deltas/batch={batch_id}"

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    def marker_path(self, batch_id: str) -> str:
        return f"{self.path}/_applied/batch={batch_id}"

    def applied(self, batch_id: str) -> bool:
        if self.layout == "merge_on_read":
            return path_exists(self.spark, f"{self.delta_path(batch_id)}/_SUCCESS")
        return path_exists(self.spark, f"{self.marker_path(batch_id)}/_SUCCESS")

    def read(self) -> DataFrame:
        cols = [*KEY, self.measure, "received_at"]
        if self.layout == "merge_on_read" and path_exists(self.spark, f"{self.path}/deltas"):
            return best_versions(self.spark.read.parquet(f"{self.path}/deltas").select(*cols), self.measure)
        if not path_exists(self.spark, self.data_path):
            schema = f"report_id string, ts timestamp_ntz, {self.measure} bigint, received_at timestamp_ntz"
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.data_path).select(*cols)

    def merge(self, batch_id: str, batch: DataFrame) -> bool:
        """Apply one batch unless already applied.  Returns whether it was applied."""
        if self.applied(batch_id):
            return False
        if self.layout == "merge_on_read":
            # The committed delta folder is itself the record that the batch was applied.
            batch.select(*KEY, self.measure, "received_at").write.mode("overwrite").parquet(self.delta_path(batch_id))
            return True
        rows = batch.select(*KEY, self.measure, "received_at").withColumn("day", F.to_date("ts"))
        days = [r[0] for r in rows.select("day").distinct().collect()]
        if days:
            incoming = rows
            if path_exists(self.spark, self.data_path):
                # Only the stored days the batch touches are read (partition pruning).
                stored = self.spark.read.parquet(self.data_path).where(F.col("day").isin(days))
                incoming = stored.select(*KEY, self.measure, "received_at", "day").unionByName(rows)
            merged = best_versions(incoming, self.measure).withColumn("day", F.to_date("ts"))
            scratch = scratch_path(self.spark, "upsert")
            merged.write.parquet(scratch)
            (
                self.spark.read.parquet(scratch)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("day")
                .parquet(self.data_path)
            )
        marker = self.spark.createDataFrame(
            [(batch_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
            "batch string, applied_at timestamp_ntz",
        )
        marker.coalesce(1).write.mode("overwrite").parquet(self.marker_path(batch_id))
        return True
