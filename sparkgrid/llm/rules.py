"""Keep or reject documents by an isolation forest over the statistics of text rules.

Random splits part an unusual document from the others after few steps, so a short mean
path marks it.  The path length below which documents are rejected is set on all labelled rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgrid.llm.features import map_texts
from sparkgrid.llm.words import Texts, repeated_lines, repeated_words
from sparkgrid.session import written
from sparkgrid.sources.tables import read_table

TREES, TREE_ROWS = 100, 256
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def rule_statistics(texts: Texts) -> list[np.ndarray]:
    """Words, their characters, symbols, repeated lines, and words in repeated runs of three."""
    data = texts.data
    letters = ((data & 0xC0) != 0x80) & ~_SPACE[data]
    return [
        np.diff(texts.words),
        texts.count(letters),
        texts.count(_SYMBOL[data]),
        repeated_lines(texts),
        repeated_words(texts, texts.hashes()),
    ]


def rule_shares(statistics: np.ndarray) -> np.ndarray:
    """What the forest splits on: shares of the words, which don't grow with a text."""
    words = np.maximum(statistics[:, 0], 1)
    return np.stack([*(statistics[:, k] / words for k in (1, 2, 4)), np.minimum(statistics[:, 3], 20)], 1)


class IsolationForest:
    """Trees as arrays: node k has children 2k + 1 and 2k + 2."""

    def __init__(self, rows: np.ndarray, seed: int = 0):
        random = np.random.default_rng(seed)
        self.depth = int(np.ceil(np.log2(TREE_ROWS)))
        size = 2 ** (self.depth + 1) - 1
        self.axis = np.zeros((TREES, size), np.int64)
        self.split = np.full((TREES, size), np.inf)
        self.path = np.zeros((TREES, size))
        for tree in range(TREES):
            drawn = random.choice(len(rows), min(TREE_ROWS, len(rows)), replace=False) if len(rows) else []
            self._grow(rows[drawn], tree, 0, 0, random)

    def _grow(self, rows: np.ndarray, tree: int, node: int, depth: int, random: np.random.Generator) -> None:
        n = len(rows)
        self.path[tree, node] = depth + (2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else n == 2)
        wide = np.flatnonzero(np.ptp(rows, axis=0)) if n > 1 else []
        if depth < self.depth and len(wide):
            axis = random.choice(wide)
            split = random.uniform(rows[:, axis].min(), rows[:, axis].max())
            self.axis[tree, node], self.split[tree, node] = axis, split
            self._grow(rows[rows[:, axis] <= split], tree, 2 * node + 1, depth + 1, random)
            self._grow(rows[rows[:, axis] > split], tree, 2 * node + 2, depth + 1, random)

    def path_length(self, rows: np.ndarray) -> np.ndarray:
        """Mean number of splits that part each row from the others."""
        total = np.zeros(len(rows))
        for axis, split, path in zip(self.axis, self.split, self.path, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                inner = np.isfinite(split[node])
                step = 2 * node + 1 + (rows[np.arange(len(rows)), axis[node]] > split[node])
                node = np.where(inner, step, node)
            total += path[node]
        return total / TREES


def calibrate(lengths: DataFrame, most_lost: float = 0.01) -> float:
    """The longest path to reject at, such that at most ``most_lost`` of the good rows (length) go."""
    lost = int(lengths.count() * most_lost)
    found = lengths.orderBy("length").offset(lost).first()
    return found["length"] if found else -np.inf


def fit_forest(docs: DataFrame, labels: DataFrame) -> tuple[IsolationForest, float]:
    """A forest, and its threshold from all documents labelled as good.

    An isolation forest grows each tree on a few rows: ``TREE_ROWS``, drawn from the whole table.
    """
    drawn = docs.select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(1))).limit(TREES * TREE_ROWS).distinct()
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id", "left_semi").select("text")
    found = map_texts(rows, STATISTICS, rule_statistics).toPandas()
    found = found.sort_values(list(found.columns))  # the forest doesn't depend on the order of arrival
    forest = IsolationForest(rule_shares(found.to_numpy(float)))

    def measure(texts: Texts) -> list[np.ndarray]:
        return [forest.path_length(rule_shares(np.stack(rule_statistics(texts), 1)))]

    good = labels.where(F.col("quality").cast("int") == 1).select("doc_id")
    lengths = map_texts(docs.select("doc_id", "text"), "length double", measure).join(good, "doc_id")
    return forest, calibrate(written(lengths.select("length"), "lengths"))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The columns of ``docs`` other than ``text``, the statistics, ``base_failed`` and ``kept``.

    Texts under 50 words (null and empty ones too) and those of which over half repeats fail
    outright; the forest judges the rest.  Without labels it rejects nothing more.
    """
    forest, threshold = fit_forest(docs, labels)

    def judge(texts: Texts) -> list[np.ndarray]:
        found = rule_statistics(texts)
        failed = (found[0] < 50) | (100 * found[4] > 50 * found[0])
        return [*found, failed, ~failed & (forest.path_length(rule_shares(np.stack(found, 1))) >= threshold)]

    return map_texts(docs, STATISTICS + ", base_failed boolean, kept boolean", judge)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether it stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge_documents(docs, read_table(spark, tables_dir, "labels"))
