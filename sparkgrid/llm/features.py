"""Numbers that describe how a text is written, and the sampling of labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkgrid.llm.words import Texts, read_texts, repeated_lines, repeated_words

#: One number for each text and name, in this order.
NAMES = (
    "log of words",
    "characters per word",
    "words per line",
    "different words, share",
    "words like the one before, share",
    "words in repeated runs, share",
    "repeated lines",
    "upper case, share of bytes",
    "digits, share of bytes",
    "marks, share of bytes",
    "other symbols, share of bytes",
    "bars, share of words",
    "exclamation marks, share of words",
    "points and commas, share of words",
)
_MARKS = np.isin(np.arange(256), list(b"#*$%&<>@^~{}[]\\="))
_OTHER = np.isin(np.arange(256), list(b"-_+/:;'\"()?`"))


def describe(texts: Texts) -> np.ndarray:
    """A row of ``NAMES`` for each text; an empty text has zeros."""
    data, hashes = texts.data, texts.hashes(lower=True)
    words, size = np.diff(texts.words), np.maximum(np.diff(texts.bounds), 1)
    some = np.maximum(words, 1)
    owner = texts.owner()
    order = np.lexsort((hashes, owner))
    new = np.ones(len(hashes), np.int64)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[1:] != owner[:-1])
    echo = np.zeros(len(hashes), np.int64)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    lines = texts.count(data == 10) + 1
    columns = [
        np.log1p(words),
        texts.per_word(texts.lengths) / some,
        np.minimum(words / lines, 200),
        texts.per_word(new) / some,  # words of a text stay together in this order
        texts.per_word(echo) / some,
        repeated_words(texts, hashes) / some,
        np.minimum(repeated_lines(texts), 10),
        texts.count((data >= 65) & (data <= 90)) / size,
        texts.count((data >= 48) & (data <= 57)) / size,
        texts.count(_MARKS[data]) / size,
        texts.count(_OTHER[data]) / size,
        texts.count(data == ord("|")) / some,
        texts.count(data == ord("!")) / some,
        texts.count((data == ord(".")) | (data == ord(","))) / some,
    ]
    return np.stack(columns, 1)


def id_remainder(key: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id as text; deals rows out to fixed folds."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(0)) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, fold: Column, most: int) -> DataFrame:
    """(doc_id, text, label) of at most ``most`` labelled documents in the fold, by a hash of their ids.

    Null labels don't count.  Documents with several labels give a row for each.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & fold)
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(
        F.broadcast(chosen.select("doc_id", F.col(label).cast("int").alias("label"))), "doc_id"
    )


def map_texts(docs: DataFrame, kind: str, work: Callable[[Texts], list[np.ndarray]], text: str = "text") -> DataFrame:
    """The other columns of ``docs`` with new ones, of the SQL types ``kind``, for the text."""
    others = [c for c in docs.columns if c != text]
    names = [x.split()[0] for x in kind.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, texts in read_texts(batch.column(0)):
                kept = batch.slice(first, rows).columns[1:]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, work(texts))], [*others, *names])

    head = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*others).schema)
    return docs.select(text, *others).mapInArrow(run, head + kind)
