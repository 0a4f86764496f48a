"""Shuffle records into shards in two passes, with built-in functions only.

Pass one scatters the records by seeded hashes over buckets small enough for one
task's memory.  Pass two puts each bucket in random order (``shuffle`` is a
Fisher-Yates permutation) and numbers its records after those of the buckets before
it.  A record's shard follows from its id and the number of shards alone: the shard
with the highest seeded hash wins, so one more shard takes records only into itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkgrid.sources.tables import read_table


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard of 0 to ``shards - 1`` whose hash with ``key`` is highest."""
    bids = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.struct(F.xxhash64(F.lit(seed), key, s).alias("bid"), s.alias("shard")),
    )
    return F.array_max(bids)["shard"]


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) plus one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_records(
    records: DataFrame,
    shards: int = 8,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Every record once, as (record, shard, slot); slots run from 0 in each shard.

    ``record`` is the whole input row, so columns named ``shard`` or ``slot`` clash with
    nothing.  ``bucket_bytes`` is the mean text size of a bucket.  Repeated rows and
    repeated ids all stay; they share a shard but spread over its buckets.  Null ids
    count as one id, null and empty texts as one byte, and an empty table gives an empty
    result.  Records are told apart by their place in the input, which must therefore be
    files or another source that reads alike each time.
    """
    total = records.agg(F.sum(text_bytes(F.col(text)))).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    place = F.xxhash64(F.lit(seed + 1), F.col(key), F.monotonically_increasing_id())
    scattered = records.select(
        F.struct(*(F.col(f"`{c}`") for c in records.columns)).alias("record"),
        shard_of(F.col(key), shards, seed).alias("shard"),
        place.alias("place"),
    ).withColumn("bucket", F.pmod("place", F.lit(buckets)).cast("int"))
    ahead = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = scattered.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("start"))
    mixed = scattered.groupBy("shard", "bucket").agg(
        F.shuffle(F.array_sort(F.collect_list(F.struct("place", "record"))), F.lit(seed)).alias("rows")
    )
    return (
        mixed.join(starts, ["shard", "bucket"])
        .select("shard", "start", F.posexplode("rows").alias("pos", "row"))
        .select("row.record", "shard", (F.col("start") + F.col("pos")).alias("slot"))
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files for each shard, with its slots as a column."""
    sharded.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies among eight shards, and where with a ninth."""
    out = shard_records(read_table(spark, tables_dir, "documents"), shards=8)
    doc_id, text = F.col("record.doc_id"), F.col("record.text")
    return out.select(
        doc_id.alias("doc_id"),
        text_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        shard_of(doc_id, 9).cast("int").alias("grown_shard"),
    )
