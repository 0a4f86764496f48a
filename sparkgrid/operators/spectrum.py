"""Leading eigenvalues of large sparse matrices, which tell how fast repeated products settle.

A few vectors are multiplied by the matrix several times in one job.  The products of all these
vectors with each other make a small matrix; its eigenvalues approach the leading ones of the
large matrix, and its eigenvectors tell how to mix better vectors for the next cycle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkgrid.operators.graph import uniform
from sparkgrid.session import written

#: Vectors, and products of each in one cycle.
WIDTH, DEPTH = 4, 6
#: Matrices of up to this many rows are solved whole.
WHOLE = 1000


def cyclic_part(cells: DataFrame) -> DataFrame:
    """The cells (i, j, w) that can lie on a cycle; the others add only zeros to the eigenvalues."""
    cells, size = written(cells, "cells"), None
    while (now := cells.count()) != size:
        size = now
        # Written after each step: every one names the cells twice, so the plan of several would double with each.
        cells = cells.join(cells.select(F.col("i").alias("j")).distinct(), "j", "left_semi")
        cells = cells.join(cells.select(F.col("j").alias("i")).distinct(), "i", "left_semi")
        cells = written(cells.select("i", "j", "w"), "cells")
    return cells


def _products(vectors: DataFrame, names: list[str]) -> np.ndarray:
    """All products of these columns with each other, added up over the rows."""

    def part(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(names), len(names)))
        for frame in frames:
            values = frame.to_numpy(float)
            total += values.T @ values
        a, b = np.indices(total.shape)
        yield pd.DataFrame({"a": a.ravel(), "b": b.ravel(), "v": total.ravel()})

    found = vectors.select(*names).mapInPandas(part, "a int, b int, v double").groupBy("a", "b").agg(F.sum("v").alias("v"))
    out = np.zeros((len(names), len(names)))
    for a, b, v in found.collect():
        out[a, b] = v
    return out


def leading_sizes(cells: DataFrame, count: int = 2, tolerance: float = 1e-3, seed: int = 7, whole: int = WHOLE) -> list[float]:
    """The ``count`` largest absolute values of the eigenvalues of a matrix (i, j, w), each as often as it occurs.

    Repeated cells add up.  Large matrices are done when two cycles agree within ``tolerance``.
    """
    cells = cyclic_part(cells.groupBy("i", "j").agg(F.sum("w").alias("w")).where("w <> 0"))
    rows = written(cells.select("i").distinct(), "rows")
    n = rows.count()
    if n <= whole:
        part = cells.toPandas()
        names, codes = np.unique(part[["i", "j"]].to_numpy().ravel(), return_inverse=True)
        table = np.zeros((len(names), len(names)))
        np.add.at(table, (codes[::2], codes[1::2]), part["w"].to_numpy(float))
        sizes = np.sort(np.abs(np.linalg.eigvals(table)))[::-1] if n else []
        return [*map(float, sizes), *[0.0] * count][:count]

    parts = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A row also sends its vectors so far to itself, so that a product takes one join and one grouped sum.
    own = rows.select("i", F.col("i").alias("j"), F.lit(None).cast("double").alias("w"))
    held = cells.unionByName(own).repartition(parts, "j").persist(StorageLevel.MEMORY_AND_DISK)
    now = rows.select("i", *(uniform(seed + k, F.col("i")).alias(f"x0_{k}") for k in range(WIDTH)))
    last, agreed = np.zeros(count), 0
    try:
        while True:
            for step in range(DEPTH):
                old, new = ([f"x{s}_{k}" for k in range(WIDTH)] for s in (step, step + 1))
                columns = [c for c in now.columns if c != "i"]
                sent = held.join(now.withColumnRenamed("i", "j"), "j").select(
                    "i",
                    *(F.when(F.col("w").isNull(), F.col(c)).alias(c) for c in columns),
                    *((F.col("w") * F.col(a)).alias(b) for a, b in zip(old, new, strict=True)),
                )
                now = sent.groupBy("i").agg(*(F.max(c).alias(c) for c in columns), *(F.sum(b).alias(b) for b in new))
            now = written(now, "vectors")  # rows on a cycle have a cell each
            columns = [c for c in now.columns if c != "i"]
            products = _products(now, columns)
            scale = 1 / np.sqrt(np.maximum(np.diag(products), 1e-300))
            small = len(columns) - WIDTH
            values, basis = np.linalg.eigh((products * np.outer(scale, scale))[:small, :small])
            keep = values > 1e-11 * values[-1]
            basis = scale[:small, None] * basis[:, keep] / np.sqrt(values[keep])
            found, mixes = np.linalg.eig(basis.T @ products[:small, WIDTH:] @ basis)
            order = np.argsort(-np.abs(found), kind="stable")
            sizes = np.abs(found[order])[:count]
            agreed = agreed + 1 if np.allclose(sizes, last, rtol=tolerance, atol=tolerance) else 0
            if agreed == 2:
                return [*map(float, sizes), *[0.0] * count][:count]
            last = sizes
            mixed = mixes[:, order[: WIDTH + 1]]
            mixed = np.linalg.svd(np.hstack([mixed.real, mixed.imag]), full_matrices=False)[0][:, :WIDTH]
            weights = basis @ mixed
            now = now.select("i", *(
                sum(float(w) * F.col(c) for w, c in zip(weights[:, k], columns, strict=False)).alias(f"x0_{k}") for k in range(WIDTH)
            ))
    finally:
        held.unpersist()
