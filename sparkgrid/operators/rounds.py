"""Round-by-round state for iterative jobs, kept as written tables.

Each round's state is written under ``<root>/snapshots/run=<id>/round=<t>`` and
read back before the next round, which cuts the plan's lineage every round and
survives the loss of executors and of the driver.  A round is complete once
Spark's commit marker (``_SUCCESS``) is in its folder, so a half-written round
is ignored and simply written again on resume.  The round's measures (delta,
totals) are observed while the state is written, so a round costs one job.
Runs never touch each other: a new run gets a new id (ids sort by start time)
and readers take the latest run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sparkgrid.session import path_exists


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def _child_values(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Values ``v`` of the child folders named ``<prefix>=<v>`` of ``path``."""
    if not path_exists(spark, path):
        return []
    fs, hpath = _fs(spark, path)
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            out.append(name[len(prefix) + 1 :])
    return out


class RoundStore:
    """Snapshots of an iterative job under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def run_path(self, run: str) -> str:
        return f"{self.root}/snapshots/run={run}"

    def snapshot_path(self, run: str, t: int) -> str:
        return f"{self.run_path(run)}/round={t}"

    def side_path(self, run: str, name: str) -> str:
        return f"{self.root}/{name}/run={run}"

    @staticmethod
    def new_run_id() -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def runs(self) -> list[str]:
        return sorted(_child_values(self.spark, f"{self.root}/snapshots", "run"))

    def completed_rounds(self, run: str) -> list[int]:
        """Rounds of a run whose write was committed."""
        done = []
        for v in _child_values(self.spark, self.run_path(run), "round"):
            if v.isdigit() and path_exists(self.spark, f"{self.snapshot_path(run, int(v))}/_SUCCESS"):
                done.append(int(v))
        return sorted(done)

    def latest_run(self) -> tuple[str, int] | None:
        """``(run, last completed round)`` of the latest run, if any round completed."""
        for run in reversed(self.runs()):
            done = self.completed_rounds(run)
            if done:
                return run, done[-1]
        return None

    def write_round(
        self, run: str, t: int, state: DataFrame, measures: dict[str, Column]
    ) -> tuple[DataFrame, dict]:
        """Write one round's state and return it read back, with its measures.

        The measures are aggregated by ``observe`` in the same job as the write;
        a rewrite of a half-written round replaces only that round's folder.
        """
        obs = Observation(f"round_{t}_{uuid.uuid4().hex[:6]}")
        observed = state.observe(obs, *[c.alias(k) for k, c in measures.items()])
        observed.write.mode("overwrite").parquet(self.snapshot_path(run, t))
        return self.read_round(run, t), dict(obs.get)

    def read_round(self, run: str, t: int) -> DataFrame:
        return self.spark.read.parquet(self.snapshot_path(run, t))

    def read_all_rounds(self, run: str, upto: int | None = None) -> DataFrame:
        """Every completed round of a run, with a ``round`` column."""
        done = self.completed_rounds(run)
        if upto is not None:
            done = [t for t in done if t <= upto]
        base = self.run_path(run)
        paths = [self.snapshot_path(run, t) for t in done]
        return self.spark.read.option("basePath", base).parquet(*paths)
