"""Find phrases whose words occur together more often than apart, by exact counts.

A first reading counts words and pairs of words by their hashes and keeps a filter of fixed size
of the frequent ones.  A phrase can be frequent only if all words and pairs in it are, so the
second reading counts few phrases, and those by their own text.

The counts are kept as streams in two orders: by a phrase's first words (prefix order) and by its
last words (suffix order).  Sort-merge joins then pass the streams in step to bring together the
counts of a phrase, of its left and right parts, and of the longer phrases around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgrid.llm.words import LOWER, hash_spans, mix
from sparkgrid.session import shuffles_freed, written
from sparkgrid.sources.tables import read_table

#: Bits of the filter, as a power of two, and how many of them each frequent word or pair sets.
FILTER_BITS, MARKS = 26, 2
#: Bytes of text that a task counts before it hands the counts on.
TEXT_BYTES = 2 << 20
_ROW = 1 << 13  # words of the filter that come to the driver in one row
_SPACE, _BREAK = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_SPACE[[9, 32]] = True


class Pieces:
    """The words of some texts in lower case: where each lies, its language, and a number of its piece."""

    def __init__(self, texts: pa.Array, lang: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.data, bounds = LOWER[raw], offsets - offsets[0]
        stops = _BREAK[self.data]
        inside = ~(stops | _SPACE[self.data])
        new = np.zeros(len(inside) + 1, bool)  # where a text begins, so does a word
        new[bounds] = True
        before = np.concatenate([[False], inside])
        self.starts = np.flatnonzero(inside & (~before[:-1] | new[:-1]))
        after = np.concatenate([inside[1:], [False]])
        self.lengths = np.flatnonzero(inside & (~after | new[1:])) + 1 - self.starts
        text = np.searchsorted(bounds, self.starts, side="right") - 1
        self.piece = np.cumsum(stops, dtype=np.int64)[self.starts] + text if len(self.starts) else self.starts
        self.lang = lang.dictionary_encode()
        self.code = self.lang.indices.to_numpy()[text]
        names = [int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in self.lang.dictionary.to_pylist()]
        self.hashes = hash_spans(self.data, self.starts, self.lengths)
        if len(self.starts):
            self.hashes = mix(self.hashes + np.array(names, np.uint64)[self.code])

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of each run of ``size`` words within a piece."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        first = np.flatnonzero(self.piece[:n] == self.piece[size - 1 :])
        found = self.hashes[first]
        for k in range(1, size):
            found = mix(found) + self.hashes[first + k]
        return first, found

    def text(self, first: np.ndarray, size: int) -> pa.Array:
        """The runs' words, joined by spaces."""
        words = []
        for k in range(size):
            starts, lengths = self.starts[first + k], self.lengths[first + k]
            cuts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
            letters = self.data[np.repeat(starts - cuts[:-1], lengths) + np.arange(cuts[-1])]
            words.append(pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(cuts), pa.py_buffer(letters)))
        return pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())).cast(pa.string())


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[Pieces]:
    """The words of a task's rows (text, lang), about ``TEXT_BYTES`` at a time."""
    held, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            held.append(part)
            size += pc.sum(pc.binary_length(part.column(0))).as_py() or 0
            if size > TEXT_BYTES:
                rows = pa.Table.from_batches(held).combine_chunks()
                yield Pieces(rows.column(0).chunk(0), rows.column(1).chunk(0))
                held, size = [], 0
    if held:
        rows = pa.Table.from_batches(held).combine_chunks()
        yield Pieces(rows.column(0).chunk(0), rows.column(1).chunk(0))


def _in_parts(names: list[str], columns: list[pa.Array], rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """The columns as short batches, since Spark holds each of them whole."""
    whole = pa.RecordBatch.from_arrays(columns, names)
    yield from (whole.slice(at, rows) for at in range(0, len(whole), rows))


def _count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _read(batches):
        keys, n = np.unique(np.concatenate([part.runs(1)[1], part.runs(2)[1]]), return_counts=True)
        yield from _in_parts(["key", "n"], [pa.array(keys.view(np.int64)), pa.array(n)])


def frequent_filter(texts: DataFrame, least: int) -> np.ndarray:
    """A bit table in which every word and pair of words with ``least`` occurrences is marked, and few others.

    Its size is fixed: with very many frequent pairs it lets more others through, which costs
    time but changes no count.
    """
    counted = texts.mapInArrow(_count_hashes, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    at = [f"shiftrightunsigned(key, {k * (64 - FILTER_BITS)}) & {(1 << FILTER_BITS) - 1}" for k in range(MARKS)]
    marked = counted.where(F.col("n") >= least).selectExpr(f"explode(array({', '.join(at)})) AS at")
    words = marked.groupBy(F.expr("shiftright(at, 6)").alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(at & 63 AS int)))").alias("bits"))

    def joined(part: pd.DataFrame) -> pd.DataFrame:
        row = np.zeros(_ROW, np.int64)
        row[part["word"] % _ROW] = part["bits"]
        return pd.DataFrame({"row": part["word"].iloc[:1] // _ROW, "bits": [row.tobytes()]})

    table = np.zeros((1 << FILTER_BITS - 6) // _ROW * _ROW, np.uint64).reshape(-1, _ROW)
    with shuffles_freed(texts.sparkSession):
        rows = words.groupBy(F.expr(f"word div {_ROW}")).applyInPandas(joined, "row long, bits binary").collect()
    for row, bits in rows:
        table[row] = np.frombuffer(bits, np.uint64)
    return table.ravel()


def _marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    found = np.ones(len(keys), bool)
    for k in range(MARKS):
        at = keys >> np.uint64(k * (64 - FILTER_BITS)) & np.uint64((1 << FILTER_BITS) - 1)
        found &= (table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def phrase_counts(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, size, phrase, n) of all phrases of ``longest`` words at most with ``least`` occurrences.

    ``size`` is the number of words; the row of size 0 has the number of all words of the language.
    """
    table = texts.sparkSession.sparkContext.broadcast(frequent_filter(texts, least))
    names = ["lang", "size", "phrase", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _read(batches):
            total = np.bincount(part.code, minlength=len(part.lang.dictionary))
            none = pa.array([""] * len(total))
            yield pa.RecordBatch.from_arrays([part.lang.dictionary.cast(pa.string()), pa.array(np.zeros(len(total), np.int32)), none, pa.array(total)], names)
            begins = np.zeros(len(part.hashes) + longest, bool)  # words that begin a frequent pair
            for size in range(1, longest + 1):
                first, keys = part.runs(size)
                if size < 3:
                    good = _marked(table.value, keys)
                    if size == 2:
                        begins[first[good]] = True
                else:
                    good = np.logical_and.reduce([begins[first + k] for k in range(size - 1)])
                _, at, n = np.unique(keys[good], return_index=True, return_counts=True)
                first = first[good][at]
                lang = part.lang.dictionary.cast(pa.string()).take(pa.array(part.code[first]))
                sizes = pa.array(np.full(len(first), size, np.int32))
                yield from _in_parts(names, [lang, sizes, part.text(first, size), pa.array(n)])

    found = texts.mapInArrow(count, "lang string, size int, phrase string, n long")
    total = found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return written(total.where((F.col("n") >= least) | (F.col("size") == 0)), "phrases")


def find_phrases(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's first ``top`` phrases of 2 to ``longest`` words.

    ``a`` counts a phrase, ``l`` and ``r`` the two parts of its weakest cut, and ``n`` all words of the
    language; ``score`` is ``a * a / (l * r)`` in whole millionths.  A phrase goes if a longer one
    around it occurs half as often or more.  Words are in lower case (A to Z) and phrases don't
    cross marks or line ends.  A null language is ``und``, null texts are empty, repeated rows count
    each, other columns don't count, and an empty table gives an empty one.
    """
    texts = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    counts = phrase_counts(texts, longest, least)
    longer = counts.where("size > 1").select("*", F.split("phrase", " ").alias("words"))
    part = "array_join(slice(words, {}, {}), ' ')"
    cuts = longer.selectExpr("*", "explode(sequence(1, size - 1)) AS k").selectExpr(
        "lang", "phrase", "n AS a", "k", f"{part.format(1, 'k')} AS head", f"{part.format('k + 1', 'size - k')} AS tail"
    )
    known = counts.where("size > 0")
    prefix_order = known.selectExpr("lang", "phrase AS head", "n AS l").hint("merge")
    suffix_order = known.selectExpr("lang", "phrase AS tail", "n AS r").hint("merge")
    whole = [f"CAST({x} AS decimal(19,0))" for x in "alr"]
    score = f"CAST(({whole[0]} * {whole[0]} * 1000000BD) div ({whole[1]} * {whole[2]}) AS long)"
    scored = cuts.join(prefix_order, ["lang", "head"]).join(suffix_order, ["lang", "tail"]).withColumn("score", F.expr(score))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))

    inner = longer.where("size > 2").selectExpr("*", "explode(sequence(2, size - 1)) AS m").selectExpr(
        "lang", "n", "words", "m", "explode(sequence(1, size - m + 1)) AS i"
    )
    around = inner.selectExpr("lang", f"{part.format('i', 'm')} AS phrase", "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = weakest.join(around.hint("merge"), ["lang", "phrase"], "left").where("around IS NULL OR 100 * around < 50 * cut.a")
    kept = kept.select("lang", "phrase", "cut.*")

    order = "ORDER BY score DESC, a DESC, phrase"
    # The best of each part of a language are found first, so no task sorts a whole language.
    parts = kept.selectExpr("*", f"row_number() OVER (PARTITION BY lang, pmod(xxhash64(phrase), 512) {order}) AS place")
    ranked = parts.where(F.col("place") <= top).selectExpr("*", f"row_number() OVER (PARTITION BY lang {order}) AS rank")
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(totals, "lang").selectExpr(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The firmest phrases of two and three words in each language of the documents."""
    return find_phrases(read_table(spark, tables_dir, "documents"))
