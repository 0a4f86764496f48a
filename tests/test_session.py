"""Written tables leave no shuffle files behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from sparkgrid.session import FREE_SHUFFLES, written


def shuffle_files(spark):
    return spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()


def test_written_rows_keep_no_shuffle_files(spark):
    def left():
        files = shuffle_files(spark)
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before, setting = left(), spark.conf.get(FREE_SHUFFLES)
    rows = written(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    deadline = time.monotonic() + 20  # the files go shortly after the query
    while left() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not left() - before
    assert sorted(map(tuple, rows.collect()))[0] == (0, 143)
    assert spark.conf.get(FREE_SHUFFLES) == setting
