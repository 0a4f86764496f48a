"""Nearest vectors by inner product, found in a forest of sorted hash strings.

Each tree hashes the vectors to strings of bits by random planes and keeps them sorted.  A
query descends to the entries that share its longest prefix; then all trees ascend together,
a bit at a time, until enough candidates lie under the prefixes.  Candidates are compared
exactly.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkgrid.sources.tables import read_table

TREES, BITS = 16, 32
#: Vectors in one forest, and queries that search it in one task.
FOREST_ROWS, QUERY_ROWS = 8192, 8192
#: Ascend until so many candidates for each wanted row, and this share of the forest, are found.
WANTED_TIMES, SHARE = 20, 0.2


class PrefixForest:
    """Trees over the rows of a matrix; longer rows and shorter ones are made alike first.

    One more component brings all rows to the same length, so that the angle to a query
    ranks them by inner product.
    """

    def __init__(self, rows: np.ndarray, seed: int = 0):
        self.rows = rows
        norms = (rows**2).sum(1)
        self.planes = np.random.default_rng(seed).normal(size=(rows.shape[1] + 1, TREES * BITS))
        lifted = np.column_stack([rows, np.sqrt(np.maximum(norms.max() - norms, 0))])
        codes = self._codes(lifted)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, 1)

    def _codes(self, rows: np.ndarray) -> np.ndarray:
        bits = (rows @ self.planes > 0).reshape(len(rows), TREES, BITS)
        return (bits * (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).sum(2).T

    def candidates(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """Rows under the longest prefixes that together hold ``wanted`` entries, for each query."""
        codes = self._codes(np.column_stack([queries, np.zeros(len(queries))]))
        low, high = np.zeros((2, TREES, len(queries)), np.int64)
        open_ = np.arange(len(queries))
        for free in range(BITS + 1):  # bits below the prefix
            prefix = codes[:, open_] >> free << free
            for t in range(TREES):
                low[t, open_] = np.searchsorted(self.codes[t], prefix[t])
                high[t, open_] = np.searchsorted(self.codes[t], prefix[t] + (1 << free))
            open_ = open_[(high[:, open_] - low[:, open_]).sum(0) < wanted]
            if not len(open_):
                break
        return [
            np.unique(np.concatenate([self.order[t, low[t, q] : high[t, q]] for t in range(TREES)]))
            for q in range(len(queries))
        ]


def usable(vector: Column) -> Column:
    """Whether all components are finite numbers and one isn't zero."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, top: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``top`` nearest rows of each query, its own id excepted.

    Rows are dealt to forests of about ``FOREST_ROWS``, each query searches all forests, and the
    best finds are merged.  Ties go to the smaller id.  Vectors that are null, zero or not
    finite take no part, nor do those whose length isn't the most common one.  Repeated
    rows are candidates each; equal queries give one answer.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("v")))
    counts = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width, total = (counts["width"], counts["count"]) if counts else (0, 0)
    rows = rows.where(F.size("v") == width)
    asked = vectors.where(is_query).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    asked = asked.where(F.col("id").isNotNull() & usable(F.col("v")) & (F.size("v") == width)).dropDuplicates()
    forests = max(1, math.ceil(total / FOREST_ROWS))
    blocks = max(1, math.ceil(asked.count() / QUERY_ROWS))
    place = F.xxhash64("id", F.monotonically_increasing_id())
    held = rows.select(
        "id", "v", F.lit(False).alias("asks"), F.pmod(place, F.lit(forests)).alias("forest"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"),
    )
    asking = asked.select(
        "id", "v", F.lit(True).alias("asks"),
        F.explode(F.sequence(F.lit(0), F.lit(forests - 1)).cast("array<long>")).alias("forest"),
        F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).alias("block"),
    )

    def search(part: pd.DataFrame) -> pd.DataFrame:
        asks = part["asks"].to_numpy(bool)
        ids, found = part["id"].to_numpy(), []
        if asks.any() and not asks.all():
            values = np.stack(part["v"].to_numpy())
            own, forest = ids[~asks], PrefixForest(values[~asks])
            wanted = max(WANTED_TIMES * top * TREES // 4, int(SHARE * len(own) * TREES))
            for i, q, rows_ in zip(ids[asks], values[asks], forest.candidates(values[asks], wanted), strict=True):
                rows_ = rows_[own[rows_] != i]
                scores = (forest.rows[rows_] * q).sum(1)
                best = np.lexsort((own[rows_], -scores))[:top]
                mark = crc32(q.tobytes())
                found += [(i, mark, n, s) for n, s in zip(own[rows_[best]], scores[best], strict=True)]
        return pd.DataFrame(found, columns=["query_id", "mark", "vec_id", "score"])

    found = held.unionByName(asking).groupBy("forest", "block").applyInPandas(
        search, "query_id long, mark long, vec_id long, score double"
    )
    by = Window.partitionBy("query_id", "mark").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows to each embedding whose id is divisible by 20."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
