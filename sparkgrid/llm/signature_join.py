"""Remove near copies by an inverted join over the coordinates of MinHash signatures.

Every set of word n-grams gets a signature of ``COORDINATES`` least hashes.  A document is
posted under its pairs of coordinate and value.  Two sets with four fifths in common agree in
far more than ``MATCHES`` coordinates (fewer: about one pair in ten million at the very
threshold), so they share one of their rarest pairs; the lists of the others, which common
passages make long, are skipped.

Each list first compares its members with the most central one, which joins most of a family of
near copies however large it is.  Only members of lists that still hold several families then
meet those of other families.  Signatures are compared first, and the full sets are sent only for
members that agree with one of another family, to confirm these pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgrid.llm.features import map_texts
from sparkgrid.llm.ngram_join import gram_sets, set_marks
from sparkgrid.llm.words import Texts, mix
from sparkgrid.operators.components import connected_components
from sparkgrid.session import written
from sparkgrid.sources.tables import read_table

COORDINATES, MATCHES = 48, 22
#: Members of a list that meet as many others in one part.
CHUNK = 1000
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The least hashes of each set, 64 bits each; an empty set has zeros."""
    out = np.zeros((len(bounds) - 1, COORDINATES), np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        for k, factor in enumerate(_FACTORS):
            out[full, k] = np.minimum.reduceat(grams * factor, bounds[full])
    return out


def collide(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows of two tables of signatures agree in enough coordinates; hopeless rows are skipped early."""
    alive, found, seen = np.arange(len(left)), np.zeros(len(left), np.int64), 0
    for upto in (COORDINATES - MATCHES + 4, COORDINATES):
        found = found + (left[alive, seen:upto] == right[alive, seen:upto]).sum(1)
        enough = found >= MATCHES - (COORDINATES - upto)
        alive, found, seen = alive[enough], found[enough], upto
    return alive


class Members:
    """Documents in order of the list part that they are in, each with its family and signature, and maybe its set."""

    def __init__(self, rows: pa.Table):
        self.part, self.coordinate, self.family, self.mark, posted = (rows.column(k).to_numpy() for k in range(5))
        self.family = self.family.copy()
        self.signed = _flat(rows.column(5)).reshape(-1, COORDINATES)
        self.posted = (posted[:, None] >> np.arange(COORDINATES) & 1).astype(bool)
        if rows.num_columns < 7:
            return
        grams = rows.column(6).combine_chunks()
        self.sizes = pc.list_value_length(grams).to_numpy()
        codes = np.unique(_flat(grams), return_inverse=True)[1]
        self.codes, self.begins = codes, np.cumsum(self.sizes) - self.sizes
        self.kinds = int(codes.max(initial=0)) + 1

    def contents(self, rows: np.ndarray) -> np.ndarray:
        """The sets of these rows, each n-gram with the place of its row in ``rows``."""
        n = self.sizes[rows].astype(np.int64)
        place = np.repeat(np.arange(len(rows)), n)
        return place * self.kinds + self.codes[np.arange(n.sum()) + np.repeat(self.begins[rows] - np.cumsum(n) + n, n)]

    def linked(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which pairs of rows have ``percent`` of the union of their full sets in common."""
        both = np.sort(np.concatenate([self.contents(a), self.contents(b)]))
        shared = np.bincount(both[1:][both[1:] == both[:-1]] // self.kinds, minlength=len(a))
        return 100 * shared >= percent * (self.sizes[a] + self.sizes[b] - shared)

    def distances(self) -> Iterator[tuple[np.ndarray, int]]:
        """All pairs of a part: rows, and how far behind each the other one lies."""
        at, step = np.arange(len(self.part)), 1
        while len(at := at[at + step < len(self.part)]) and len(at := at[self.part[at] == self.part[at + step]]):
            yield at, step
            step += 1

    def agreeing(self, a: np.ndarray, step: int) -> np.ndarray:
        """Those of the rows whose signature agrees with that of the row ``step`` behind, of another family."""
        a = a[self.family[a] != self.family[a + step]]
        a = a[collide(self.signed[a], self.signed[a + step])]
        # A pair in several lists counts in the one of the first coordinate.
        same = (self.signed[a] == self.signed[a + step]) & self.posted[a] & self.posted[a + step]
        return a[same.argmax(1) == self.coordinate[a]]

    def candidates(self) -> np.ndarray:
        """Whether each row agrees with one of another family."""
        found = np.zeros(len(self.part), bool)
        for at, step in self.distances():
            a = self.agreeing(at[~(found[at] & found[at + step])], step)
            found[a] = found[a + step] = True
        return found

    def links(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Marks of linked documents of different families; a link makes two families of a part one."""
        found: list[np.ndarray] = [np.zeros(0, np.int64)]
        for at, step in self.distances():
            a = self.agreeing(at, step)
            for rows in np.array_split(a, len(a) // 4096 + 1):
                rows = rows[self.linked(rows, rows + step, percent)]
                found.append(rows + (rows + step << 32))
                for i in rows.tolist():
                    old = self.family[i + step]
                    low, high = (np.searchsorted(self.part, self.part[i], side=x) for x in ("left", "right"))
                    part = self.family[low:high]
                    part[part == old] = self.family[i]
        pairs = np.concatenate(found)
        return self.mark[pairs & 0xFFFFFFFF], self.mark[pairs >> 32]


def _flat(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy()


def whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of :class:`Members`, which come in order of part, in tables that cut no part."""
    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        part = held.column(0).to_numpy()
        cut = int(np.searchsorted(part, part[-1])) if len(part) else 0  # the last part may go on in the next batch
        if cut:
            yield held.slice(0, cut)
            held = held.slice(cut)
    if held is not None and len(held):
        yield held


def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows, without signatures, of members that agree with one of another family."""
    for rows in whole_parts(batches):
        yield from rows.select(range(5)).filter(pa.array(Members(rows).candidates())).to_batches()


def compare_parts(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Linked pairs (a, b) of marks."""
    for rows in whole_parts(batches):
        yield pa.RecordBatch.from_arrays([*map(pa.array, Members(rows).links(percent))], ["a", "b"])


def _contents(texts: DataFrame, signed: DataFrame, marks: DataFrame, size: int) -> DataFrame:
    """The set of each of these marks, once, read anew from a text that has it."""
    wanted = written(signed.select("mark", "id").join(marks.distinct(), "mark", "left_semi"), "wanted")
    chosen = texts.join(wanted.select("id").distinct(), "id", "left_semi")
    chosen = chosen.unionByName(texts.where("id IS NULL")).select("text")  # a set may be held by rows without a key alone

    def read(part: Texts) -> list[pa.Array | np.ndarray]:
        grams, bounds = gram_sets(part, size)
        return [set_marks(grams, bounds), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(grams.view(np.int64)))]

    found = map_texts(chosen, "mark long, grams array<long>", read)
    return written(found.join(wanted.select("mark"), "mark", "left_semi").dropDuplicates(["mark"]), "contents")


def confirmed(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of marks whose full sets, given as (mark, grams), have ``percent`` of their union in common."""
    sides = pairs.join(contents.select(F.col("mark").alias("a"), F.col("grams").alias("x")), "a").join(
        contents.select(F.col("mark").alias("b"), F.col("grams").alias("y")), "b"
    )
    sides = sides.select("a", "b", F.size("x").alias("n"), F.size("y").alias("m"), F.size(F.array_intersect("x", "y")).alias("shared"))
    return written(sides.where(f"100L * shared >= {percent}L * (n + m - shared)").select("a", "b"), "links")


def _named(groups: DataFrame, marks: DataFrame, name: str) -> DataFrame:
    """The marks with the least mark of their component as a column of this name."""
    found = groups.select(F.col("node").alias("mark"), F.col("root").alias(name))
    return marks.join(found, "mark", "left").withColumn(name, F.coalesce(name, "mark"))


def mark_near_copies(
    docs: DataFrame, size: int = 4, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, n_shingles, component_id, kept): one document of each group of near copies is kept.

    Two documents link when their sets of ``size``-word runs have at least ``percent`` (80 or
    more) of their union in common; ``component_id`` is the least key that links lead to.  A
    text of fewer words has them all as one run.  Null and empty texts have no runs, link with
    nothing and are kept.  Repeated rows stay, a row without a key is kept only if no other of
    its group has one, other columns don't count, and an empty table gives an empty one.
    """
    if percent < 80:
        raise ValueError("signatures are made for sets with 80 % in common or more")

    def describe(part: Texts) -> list[pa.Array | np.ndarray]:
        grams, bounds = gram_sets(part, size)
        signed = signatures(grams, bounds).view(np.int64)
        every = np.arange(len(part) + 1, dtype=np.int32) * COORDINATES
        return [
            np.diff(bounds),
            set_marks(grams, bounds),
            pa.ListArray.from_arrays(pa.array(every), pa.array(signed.ravel())),
        ]

    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sets = written(map_texts(texts, "n long, mark long, signature array<long>", describe), "sets")
    full = sets.where("n > 0")
    signed = full.groupBy("mark").agg(F.min("id").alias("id"), F.min("n").alias("n"), F.first("signature").alias("signature"))
    signed = written(signed, "signed")

    posts = signed.select("mark", F.posexplode("signature").alias("k", "value"))
    posts = posts.selectExpr("mark", "value & -64L | k AS pair")
    held = posts.groupBy("pair").agg(F.count("mark").alias("held"))
    # Pairs that no other document has are the rarest, and lead nowhere; of the others, the most frequent are skipped.
    shared = F.array_sort(F.collect_list(F.struct("held", "pair")))
    rarest = F.slice(shared, 1, F.greatest(F.lit(0), F.count("pair").cast("int") - (MATCHES - 1)))
    ranked = posts.join(held.where("held > 1"), "pair").groupBy("mark").agg(rarest.alias("posts"), F.sum(F.col("held") - 1).alias("central"))
    bits = f"aggregate(posts, 0L, (m, x) -> m | shiftleft(1L, CAST(x.pair & 63 AS int))) AS posted"
    lists = written(ranked.selectExpr("mark", "central", bits, "inline(posts)").drop("held"), "lists")

    # The member with the most common values lies in the middle of a family, so most others link to it.
    middle = lists.groupBy("pair").agg(F.max_by("mark", F.struct("central", "mark")).alias("middle"))
    brief = signed.select("mark", "n", "signature")
    agree = "size(filter(zip_with(signature, other, (x, y) -> x = y), z -> z)) AS agree"
    fits = f"100 * n >= {percent} * m AND {percent} * n <= 100 * m"
    stars = (
        lists.join(middle, "pair").where("mark <> middle").select("mark", "middle").distinct().join(brief, "mark")
        .join(brief.selectExpr("mark AS middle", "n AS m", "signature AS other"), "middle")
        .where(fits).selectExpr("mark", "middle", agree).where(F.col("agree") >= MATCHES)
    )
    stars = stars.groupBy(F.col("mark").alias("a")).agg(F.max_by("middle", F.struct("agree", "middle")).alias("b"))
    stars = written(stars, "stars")
    ends = stars.select(F.explode(F.array("a", "b")).alias("mark"))
    stars = confirmed(stars, _contents(texts, signed, ends, size), percent)
    families = _named(connected_components(stars), signed.select("mark"), "family")
    members = written(lists.select("pair", "mark", "posted").join(families, "mark"), "members")

    # The largest family of a list needn't meet itself; all others of the list meet it and each other, part by part.
    families = members.groupBy("pair", "family").agg(F.count("mark").alias("n"))
    open_lists = families.groupBy("pair").agg(
        F.max_by("family", F.struct("n", "family")).alias("home"), F.max("n").alias("n"), F.sum("n").alias("all")
    ).where("all > n").selectExpr("pair", "home", f"ceil(n / {CHUNK}) AS homes", f"ceil((all - n) / {CHUNK}) AS others")
    at = "pmod(xxhash64(mark), IF(family = home, homes, others))"
    meets = f"""IF(family = home, transform(sequence(0L, others - 1), x -> struct({at} AS i, x AS j)), concat(
        transform(sequence(0L, homes - 1), x -> struct(x AS i, {at} AS j)),
        IF(others = 1, array(), transform(sequence(0L, others - 1), x -> struct(-1 - least({at}, x) AS i, greatest({at}, x) AS j)))))"""
    waiting = written(members.join(open_lists, "pair"), "open")
    dealt = waiting.selectExpr("*", f"explode({meets}) AS place").selectExpr(
        "xxhash64(pair, place.i, place.j) AS part", "pair & 63 AS coordinate", "family", "mark", "posted"
    )

    def by_part(rows: DataFrame) -> DataFrame:
        return rows.select(*dealt.columns, *(c for c in rows.columns if c not in dealt.columns)).repartition("part").sortWithinPartitions("part")

    signs = signed.select("mark", "signature")
    agreeing = by_part(dealt.join(signs, "mark")).mapInArrow(find_candidates, "part long, coordinate long, family long, mark long, posted long")
    agreeing = written(agreeing, "agreeing")
    full_sets = signs.join(_contents(texts, signed, agreeing.select("mark"), size), "mark")
    compared = by_part(agreeing.join(full_sets, "mark"))
    links = stars.unionByName(compared.mapInArrow(lambda batches: compare_parts(batches, percent), "a long, b long"))

    named = _named(connected_components(links), signed.select("mark", "id"), "root")
    lowest = named.groupBy("root").agg(F.min("id").alias("component_id"))
    found = named.join(lowest, "root").select("mark", "component_id")
    return sets.select("id", "n", "mark").join(found, "mark", "left").select(
        F.col("id").alias(key),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    ).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among the documents, by runs of four words, and which document of each group stays."""
    return mark_near_copies(read_table(spark, tables_dir, "documents"))
