"""Score text quality by an additive model with pairwise interactions.

Each feature of a text is binned.  Boosting goes round the features in turn, and each
step fits a shallow tree to one feature's bins, which adds to that feature's lookup table.
Pairs of features then get tables of their own from what is left over.  A score is the sum
of the looked-up values, so it can be read feature by feature.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgrid.llm.features import describe, id_remainder, labelled_sample, map_texts
from sparkgrid.llm.words import Texts
from sparkgrid.sources.tables import read_table

#: The most labelled documents that a model is fitted on.
SAMPLE = 20_000
BINS, PAIR_BINS = 32, 8


def tree_values(gradient: np.ndarray, weight: np.ndarray, depth: int, least: float = 5.0) -> np.ndarray:
    """Values of a shallow regression tree over ordered bins, from their sums of gradient and weight."""
    total, mass = gradient.sum(), weight.sum()
    if depth and len(gradient) > 1:
        left, below = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = left**2 / (below + 1) + (total - left) ** 2 / (mass - below + 1) - total**2 / (mass + 1)
        gain[(below < least) | (mass - below < least)] = 0
        k = int(np.argmax(gain)) + 1
        if gain[k - 1] > 1e-6:
            return np.concatenate(
                [tree_values(gradient[:k], weight[:k], depth - 1), tree_values(gradient[k:], weight[k:], depth - 1)]
            )
    return np.full(len(gradient), total / (mass + 1))


@dataclass
class AdditiveModel:
    """Lookup tables over binned features and over pairs of them; the sum is a log-odds."""

    edges: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, side="right") for e, x in zip(self.edges, rows.T, strict=True)])

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(bins.shape[1], self.base)
        for table, b in zip(self.tables, bins, strict=True):
            total += table[b]
        for (i, j), table in self.pairs.items():
            total += table[bins[i] * PAIR_BINS // BINS, bins[j] * PAIR_BINS // BINS]
        return total

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        return 1 / (1 + np.exp(-self.log_odds(self.bins(rows))))


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = 60, pairs: int = 6, rate: float = 0.2) -> AdditiveModel:
    """Fit by cyclic boosting.  Without both labels, every score is the same."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    width = rows.shape[1]
    shares = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.quantile(x, shares) if len(x) else np.zeros(BINS - 1) for x in rows.T]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((width, BINS)))
    if 0 < labels.sum() < len(labels):
        bins = model.bins(rows)
        odds = model.log_odds(bins)

        def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-odds))
            return np.bincount(cells, labels - chance, size), np.bincount(cells, chance * (1 - chance), size)

        for _ in range(rounds):
            for i in range(width):
                step = rate * tree_values(*sums(bins[i], BINS), depth=2)
                model.tables[i] += step
                odds += step[bins[i]]
        coarse = bins * PAIR_BINS // BINS
        cells = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(width), 2)}
        left = {p: (lambda g, h: (g**2 / (h + 5)).sum())(*sums(c, PAIR_BINS**2)) for p, c in cells.items()}
        for pair in sorted(left, key=left.get, reverse=True)[:pairs]:
            model.pairs[pair] = np.zeros((PAIR_BINS, PAIR_BINS))
        for _ in range(rounds // 4):
            for pair, table in model.pairs.items():
                gradient, weight = sums(cells[pair], PAIR_BINS**2)
                rows_first = tree_values(
                    gradient.reshape(PAIR_BINS, -1).sum(1), weight.reshape(PAIR_BINS, -1).sum(1), depth=1
                )
                top = int(np.argmax(rows_first != rows_first[0])) or PAIR_BINS
                step = np.empty_like(table)
                for part in (slice(0, top), slice(top, PAIR_BINS)):
                    g, h = (x.reshape(PAIR_BINS, -1)[part].sum(0) for x in (gradient, weight))
                    step[part] = rate * tree_values(g, h, depth=1)
                table += step
                odds += step.ravel()[cells[pair]]
    return model


def fit_documents(docs: DataFrame, labels: DataFrame, label: str, fold: Column, most: int = SAMPLE) -> AdditiveModel:
    """Fit on at most ``most`` labelled documents of the fold; only their features reach the driver."""
    sample = labelled_sample(docs, labels, label, fold, most).select("label", "text")
    found = map_texts(sample, "features array<double>", lambda t: [list(describe(t))]).toPandas()
    rows = np.stack(found["features"]) if len(found) else np.zeros((0, describe(NO_TEXT).shape[1]))
    return fit(rows, found["label"].to_numpy(float))


_NONE = np.zeros(0, np.int64)
NO_TEXT = Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64), _NONE, _NONE, np.zeros(1, np.int64))


def score_texts(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """The columns of ``docs`` other than ``text``, and ``score``.

    Null and empty texts get the score of a text without words; repeated rows all stay.
    """
    return map_texts(docs, "score double", lambda t: [model.score(describe(t))])


def in_training(key: str = "doc_id") -> Column:
    return id_remainder(key, 5) != 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; the fold that the model didn't see is marked as held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_documents(docs, read_table(spark, tables_dir, "labels"), "quality", in_training())
    return score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", (~in_training()).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
