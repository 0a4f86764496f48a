"""The input tables and the two sensor feed layouts.

Tables are read with an explicit schema so every text field stays text and a
missing column fails at once rather than deep inside a job.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkgrid.functions.text import source_key

_S = T.StringType()
_NTZ = T.TimestampNTZType()
_L = T.LongType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Traffic sensor CSV fields 0-8 in file order, plus the file and arrival time.
TRAFFIC_FIELDS = [
    "state",
    "travel_time_mean",
    "speed_mean",
    "segment_ref",
    "travel_time_median",
    "ts_text",
    "vehicle_count",
    "entry_seq",
    "report_id",
]
# Pollution station CSV fields 0-7 in file order.
POLLUTION_FIELDS = [
    "ozone",
    "particulates",
    "co_index",
    "so2_index",
    "no2_index",
    "lon",
    "lat",
    "ts_text",
]

SCHEMAS: dict[str, T.StructType] = {
    "traffic_readings": _schema(
        *[(n, _S) for n in TRAFFIC_FIELDS], ("file_name", _S), ("received_at", _NTZ)
    ),
    "pollution_readings": _schema(
        *[(n, _S) for n in POLLUTION_FIELDS], ("file_name", _S), ("received_at", _NTZ)
    ),
    "int_cells": _schema(("tag", _S), ("i", _L), ("j", _L), ("v", _L)),
    "transition_cells": _schema(("i", _L), ("j", _L), ("w", _D)),
    "start_vector": _schema(("i", _L), ("v", _D)),
    "link_lists": _schema(("node", _S), ("neighbors", T.ArrayType(_S, True))),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder, with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Feed:
    """Where a sensor feed keeps its time, measure and key.

    ``separator`` is the character between date and time in its timestamp text,
    ``header_time`` the value the time field takes on a file's header line.
    """

    name: str
    table: str
    measure: str
    separator: str
    header_time: str
    key_name: str
    key: Callable[[], Column]
    fields: tuple[str, ...]

    def raw_columns(self) -> list[str]:
        return list(self.fields) + ["file_name", "received_at"]


TRAFFIC = Feed(
    name="traffic",
    table="traffic_readings",
    measure="vehicle_count",
    separator="T",
    header_time="TIMESTAMP",
    key_name="report_id",
    key=lambda: F.col("report_id"),
    fields=tuple(TRAFFIC_FIELDS),
)

POLLUTION = Feed(
    name="pollution",
    table="pollution_readings",
    measure="co_index",
    separator=" ",
    header_time="timestamp",
    key_name="source",
    key=lambda: source_key("file_name"),
    fields=tuple(POLLUTION_FIELDS),
)
