"""Join documents whose sets of word n-grams are alike, exactly.

Rare n-grams come first in a common order, so two alike sets share one of their first few.
An index over these finds groups of sets that may be alike; all others are done.  Within a
group, sets are compared through an index of their n-grams in order of size.  Parts of its
lists that hold sets of unfit size are skipped, and the answers of a set are derived from
those of a similar set by the n-grams in which the two differ.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgrid.llm.features import map_texts
from sparkgrid.llm.words import Texts, mix, read_texts, windows
from sparkgrid.operators.components import connected_components
from sparkgrid.session import scratch_path
from sparkgrid.sources.tables import read_table

#: N-grams that go last in the order, as the most frequent ones: a fixed number at any size.
COMMON = 500_000
#: Per cent of a set's n-grams that the index holds beyond the few of which one must be shared.
EXTRA = 5
#: N-grams of the sets that one task compares with as many others.
CHUNK = 2_000_000


def gram_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text, rising, in one array, and where each text's begin.

    A text with fewer than ``size`` words, but some, has all of them as one n-gram.
    """
    hashes = texts.hashes(lower=True)
    first, grams = windows(texts, hashes, size)
    owner = texts.owner()[first]
    count = np.diff(texts.words)
    for i in np.flatnonzero((count > 0) & (count < size)):
        whole = count[i : i + 1].astype(np.uint64)
        for k in range(texts.words[i], texts.words[i + 1]):
            whole = mix(whole) + hashes[k : k + 1]
        owner, grams = np.append(owner, i), np.append(grams, mix(whole))
    order = np.lexsort((grams, owner))
    owner, grams = owner[order], grams[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    owner, grams = owner[new], grams[new]
    return grams, np.searchsorted(owner, np.arange(len(texts) + 1))


def set_marks(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit mark of each set; equal sets have equal marks, empty ones 0."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)])
    size = np.diff(bounds)
    return np.where(size > 0, mix(np.diff(sums[bounds]) + size.astype(np.uint64)), np.uint64(0)).view(np.int64)


class Group:
    """Sets in order of size, with an index from n-gram to the sets that hold it."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes, self.percent = np.array([len(s) for s in sets]), percent
        grams, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(codes, np.cumsum(self.sizes)[:-1])
        self.rows = len(sets)
        self.places = np.sort(codes * self.rows + np.repeat(np.arange(self.rows), self.sizes))
        self.marked = np.zeros(len(grams), bool)

    def tally(self, grams: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of the n-grams each set from ``low`` to ``high`` holds; other parts of the lists are skipped."""
        if high <= low or not len(grams):
            return np.zeros(max(0, high - low), np.int64)
        start = np.searchsorted(self.places, grams * self.rows + low)
        length = np.searchsorted(self.places, grams * self.rows + high) - start
        at = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
        return np.bincount(self.places[at] % self.rows - low, minlength=high - low)

    def without(self, grams: np.ndarray, other: np.ndarray) -> np.ndarray:
        self.marked[other] = True
        left = grams[~self.marked[grams]]
        self.marked[other] = False
        return left

    def components(self) -> np.ndarray:
        """For each set the first set that links lead to."""
        label, waiting = np.arange(self.rows), np.ones(self.rows, bool)
        known, held, of = None, (0, 0), 0
        x = 0
        while True:
            waiting[x] = False
            size = self.sizes[x]
            low = int(np.searchsorted(self.sizes, size * self.percent / 100))
            high = int(np.searchsorted(self.sizes, size * 100 / self.percent, side="right"))
            a, b = max(low, held[0]), min(high, held[1])
            if known is None or b <= a:
                shared = self.tally(self.sets[x], low, high)
            else:
                gone, come = self.without(self.sets[of], self.sets[x]), self.without(self.sets[x], self.sets[of])
                middle = known[a - held[0] : b - held[0]] - self.tally(gone, a, b) + self.tally(come, a, b)
                shared = np.concatenate([self.tally(self.sets[x], low, a), middle, self.tally(self.sets[x], b, high)])
            linked = low + np.flatnonzero(100 * shared >= self.percent * (size + self.sizes[low:high] - shared))
            parts = np.unique(label[linked])
            if len(parts) > 1:
                label[np.isin(label, parts)] = parts[0]
            known, held, of = shared, (low, high), x
            near = np.where(waiting[low:high], shared, -1)
            x = low + int(np.argmax(near))
            if near[x - low] < size // 2:  # none alike is left: begin anew
                rest = np.flatnonzero(waiting)
                if not len(rest):
                    return label
                x, known = int(rest[0]), None


def find_components(
    docs: DataFrame, size: int = 4, percent: int = 85, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, n_shingles, component_id): documents reachable by links share the least key among them.

    Two documents link when their sets have at least ``percent`` of their union in common.
    Null and empty texts have empty sets and link with nothing; equal sets always link.
    Repeated rows stay, null keys are allowed, and other columns don't count.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def describe(part: Texts) -> list[np.ndarray]:
        grams, bounds = gram_sets(part, size)
        return [np.diff(bounds), set_marks(grams, bounds)]

    path = scratch_path(spark, "sets")
    map_texts(texts, "n long, mark long", describe).write.parquet(path)
    sets = spark.read.parquet(path)
    distinct = sets.where("n > 0").groupBy("mark").agg(F.min("id").alias("id"))

    def new_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The n-grams, bounds and marks of a task's texts; sets that it has had already are left empty."""
        met: set[int] = set()
        for batch in batches:
            for _, _, part in read_texts(batch.column(0)):
                grams, bounds = gram_sets(part, size)
                marks = set_marks(grams, bounds)
                new = np.array([not (m in met or met.add(m)) for m in marks.tolist()], bool)
                count = np.diff(bounds)
                grams = grams[np.repeat(new, count)]
                yield grams, np.concatenate([[0], np.cumsum(count * new)]), marks

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0

        def counted() -> pa.RecordBatch:
            grams, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(grams[n > 1].view(np.int64)), pa.array(n[n > 1])], ["gram", "n"])

        for grams, _, _ in new_sets(batches):
            low = grams[grams < np.uint64(1 << 62)]  # few sets have a first n-gram beyond the least quarter
            held.append(low)
            total += len(low)
            if total > 4_000_000:
                yield counted()
                held, total = [], 0
        yield counted()

    often = texts.select("text").mapInArrow(frequent, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    top = often.orderBy(F.desc("n"), "gram").limit(COMMON).select("gram").toPandas()["gram"].to_numpy(np.int64)
    common = spark.sparkContext.broadcast(np.sort(top.view(np.uint64)))

    def first_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, bounds, marks in new_sets(batches):
            last = common.value
            known = np.zeros(len(grams), bool)
            if len(last):
                known = last[np.minimum(np.searchsorted(last, grams), len(last) - 1)] == grams
            n = np.diff(bounds)
            owner = np.repeat(np.arange(len(n)), n)
            order = np.lexsort((grams, known, owner))
            rank = np.arange(len(grams)) - bounds[owner]
            first = rank < (n - (n * percent + 99) // 100 + 1 + n * EXTRA // 100)[owner]
            columns = [grams[order][first].view(np.int64), marks[owner[first]], n[owner[first]]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["gram", "mark", "n"])

    index = texts.select("text").mapInArrow(first_grams, "gram long, mark long, n long")
    path = scratch_path(spark, "shared")
    fits = f"before.mark != mark AND 100 * before.n >= {percent} * n OR after.mark != mark AND {percent} * after.n <= 100 * n"
    order = "(PARTITION BY gram ORDER BY n, mark)"
    index.selectExpr(
        "*", f"lag(struct(mark, n)) OVER {order} AS before", f"lead(struct(mark, n)) OVER {order} AS after"
    ).where(fits).select("gram", "mark", "n").distinct().write.parquet(path)
    shared = spark.read.parquet(path)
    # Two alike sets have this many of their first n-grams in common; a set that shares fewer with all others is done.
    enough = F.expr(f"1 + floor({EXTRA * percent} * n / 10000)")
    alive = shared.groupBy("mark", "n").agg(F.count("gram").alias("grams")).where(F.col("grams") >= enough)
    # In order of size, sets that fit are joined by a chain of neighbours that fit.
    chain = shared.join(alive.select("mark"), "mark").selectExpr(
        "mark AS a", "n", f"lag(struct(mark, n)) OVER {order} AS before"
    )
    near = chain.where(f"before.mark != a AND 100 * before.n >= {percent} * n").selectExpr("a", "before.mark AS b")
    groups = connected_components(near)
    grouped = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
    members = grouped.join(distinct, grouped["node"] == distinct["mark"]).select("id", "mark", "root")

    def contents(part: Texts) -> list[pa.Array]:
        grams, bounds = gram_sets(part, size)
        raw = grams.tobytes()
        return [pa.array([raw[8 * a : 8 * b] for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary()), np.diff(bounds), set_marks(grams, bounds)]

    chosen = texts.join(members.select("id", "root"), "id").select("root", "text")
    # Sets that only rows without a key hold are found by their marks.
    keyless = map_texts(texts.where("id IS NULL").select("text", F.col("text").alias("kept")), "n long, mark long", describe)
    keyless = keyless.where("n > 0").dropDuplicates(["mark"]).join(members.where("id IS NULL").select("mark", "root"), "mark")
    chosen = chosen.unionByName(keyless.select("root", F.col("kept").alias("text")))
    path = scratch_path(spark, "groups")
    map_texts(chosen, "grams binary, n long, mark long", contents).write.parquet(path)
    held = spark.read.parquet(path)
    # Sizes of linked sets differ by one band at most, so two neighbouring bands meet.
    band = F.floor(F.log("n") / math.log(100 / percent))
    banded = held.withColumn("band", F.explode(F.array(band, band + 1)))
    sizes = banded.groupBy("root", "band").agg(F.ceil(F.sum("n") / CHUNK).alias("chunks"), F.count("n").alias("sets"))
    # Every two chunks of a band meet in one task.
    dealt = (
        banded.join(sizes.where("sets > 1"), ["root", "band"])
        .withColumn("chunk", F.pmod(F.xxhash64("mark"), F.col("chunks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
        .withColumns({"i": F.least("chunk", "other"), "j": F.greatest("chunk", "other")})
        .select("root", "band", "i", "j", "grams", "mark")
    )

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("mark")
        part = part.assign(size=part["grams"].str.len()).sort_values(["size", "mark"])
        marks = part["mark"].to_numpy()
        label = Group([np.frombuffer(g, np.uint64) for g in part["grams"]], percent).components()
        return pd.DataFrame({"a": marks, "b": marks[label]})[label != np.arange(len(label))]

    links = dealt.groupBy("root", "band", "i", "j").applyInPandas(compare, "a long, b long")
    found = connected_components(links)
    found = found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())
    least = distinct.join(found, distinct["mark"] == found["node"], "left").select(
        "mark", "id", F.coalesce("root", "mark").alias("root")
    )
    lowest = least.groupBy("root").agg(F.min("id").alias("component_id"))
    named = least.join(lowest, "root").select("mark", "component_id")
    return sets.join(named, "mark", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return find_components(read_table(spark, tables_dir, "documents"))
