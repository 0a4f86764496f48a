"""Session helpers: scratch locations for lineage cuts and a default builder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for written intermediate tables (iteration state, merged batches).

    The cluster names a shared folder in ``spark.checkpoint.dir``; that setting
    is always used when present.  Only a local session without the setting gets
    a private folder made here, since a machine-local folder is useless to a
    cluster whose executors can be lost.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a shared folder is needed to cut lineage"
        )
    root = tempfile.mkdtemp(prefix="sparkgrid-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/sparkgrid-{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query that runs inside as soon as it ends.

    Otherwise they stay until the driver happens to collect its garbage.
    """
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared scratch folder and read back, which cuts the plan's lineage.

    Nothing needs the shuffle files behind them any more, so these are removed.
    """
    return PassingTables().write(df, label)


class PassingTables:
    """Tables written to the scratch folder by one run, which removes each when nothing reads it any more."""

    def __init__(self) -> None:
        self._made: dict[int, tuple[DataFrame, str]] = {}

    def write(self, df: DataFrame, label: str) -> DataFrame:
        path = scratch_path(df.sparkSession, label)
        with shuffles_freed(df.sparkSession):
            df.write.parquet(path)
        table = df.sparkSession.read.parquet(path)
        self._made[id(table)] = table, path
        return table

    def remove(self, table: DataFrame) -> None:
        spark, path = table.sparkSession, self._made.pop(id(table))[1]
        found = spark._jvm.org.apache.hadoop.fs.Path(path)
        found.getFileSystem(spark._jsc.hadoopConfiguration()).delete(found, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark writes to."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def build_session(app: str = "sparkgrid", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    The master comes from ``master``, else from the submitting environment
    (``spark-submit`` sets ``spark.master``), else a local session is made.
    """
    from pyspark import SparkConf

    builder = SparkSession.builder.appName(app)
    if master or not SparkConf().get("spark.master", None):
        builder = builder.master(master or "local[*]")
    return (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .getOrCreate()
    )
