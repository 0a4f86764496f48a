"""Report when each sensor falls silent and when it comes back, while its rows stream in."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sparkgrid.operators.readings import is_header
from sparkgrid.sources.tables import TRAFFIC
from sparkgrid.streaming.common import as_instant, as_local, finish, kept_after_watermark, raw_stream, trigger_options


def changes(times: np.ndarray, last: int | None, silence: int) -> tuple[list[int], list[bool]]:
    """When a sensor changed and whether it was online then, given its sorted new arrival times.

    ``last`` is its latest earlier arrival if it is online, else None.  It goes offline
    ``silence`` after an arrival that no other follows by then, that moment included.
    """
    known = times if last is None else np.concatenate([[last], times])
    gaps = np.flatnonzero(np.diff(known) > silence)
    moments = np.stack([known[gaps] + silence, known[gaps + 1]], axis=1).ravel()
    states = [False, True] * len(gaps)
    return ([int(times[0])] if last is None else []) + moments.tolist(), ([True] if last is None else []) + states


def _step(silence: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """State step of one sensor.  Only sensors that are online have a state: their latest arrival."""

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = state.get[0] if state.exists else None
        if state.hasTimedOut:
            state.remove()
            moments, online = [last + silence], [False]
        else:
            times = np.zeros(0, np.int64)
            for batch in batches:
                times = np.union1d(times, batch["at"].to_numpy())
            moments, online = changes(times[times > last] if last is not None else times, last, silence)
            last = int(times[-1]) if last is None else max(int(times[-1]), last)
            state.update((last,))
            # Timers count milliseconds and must lie ahead of the watermark.
            state.setTimeoutTimestamp(max(-(-(last + silence) // 1000), state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame({"report_id": [key[0]] * len(moments), "at": moments, "online": online})

    return step


def run_sensor_status(
    spark: SparkSession,
    source: str,
    output_path: str,
    silence_seconds: int = 1800,
    delay: str = "0 seconds",
    available_now: bool = True,
    interval: str = "1 minute",
):
    """Append one row for each change of a traffic sensor between online and offline.

    Every row but a header is a sign of life at its arrival time, whatever it says.  Rows must
    come in arrival order from batch to batch.  A silence is reported once the arrivals of any
    sensors have passed its end.  A restart goes on from the stored state.
    """
    rows = raw_stream(spark, source, TRAFFIC).withColumn("arrival", as_instant("received_at")).withWatermark("arrival", delay)
    signs = rows.where(kept_after_watermark(~is_header(TRAFFIC), "arrival"))
    found = signs.select("report_id", F.unix_micros("arrival").alias("at"), "arrival").groupBy("report_id").applyInPandasWithState(
        _step(silence_seconds * 1_000_000), "report_id string, at long, online boolean", "last long",
        "append", GroupStateTimeout.EventTimeTimeout,
    )
    writer = (
        found.select("report_id", as_local(F.timestamp_micros("at")).alias("changed_at"), "online")
        .writeStream.format("parquet")
        .option("path", f"{output_path}/changes")
        .option("checkpointLocation", f"{output_path}/checkpoint")
        .outputMode("append")
    )
    return finish(trigger_options(writer, available_now, interval).start(), available_now)


def read_sensor_status(spark: SparkSession, output_path: str) -> DataFrame:
    """All changes so far: ``report_id, changed_at, online``."""
    return spark.read.parquet(f"{output_path}/changes")
