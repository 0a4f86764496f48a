"""Pack tokenised documents into training sequences with little padding.

Documents keep their order.  Windows of at most ``length`` tokens end at the end of a
document or sentence where that costs little: dynamic programming picks the cuts that
minimise padding plus a penalty for each kind of cut, and a monotone queue gives each
step its best predecessor, so the work is in proportion to the number of sentences.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from sparkgrid.llm.pieces import piece_encoder, tokenizer_file
from sparkgrid.sources.tables import read_table

#: Penalties in tokens of padding for a cut in a document.
SENTENCE_CUT, HARD_CUT = 8, 48
#: A sentence longer than this may also be cut inside, at each multiple of it.
LONG_SENTENCE = 64
PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


@cache
def sentence_ends(path: str) -> np.ndarray:
    """For each id of a tokenizer, whether a sentence or line can end with it."""
    tokenizer = piece_encoder(path).tokenizer
    size = tokenizer.get_vocab_size()
    return np.array([tokenizer.decode([i]).endswith((".", "!", "?", "\n")) for i in range(size)] + [False])


def cut_points(ids: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a window may end in the joined documents, rising, and the penalty there.

    ``sizes`` are the documents' token counts in ``ids``; there are no empty ones.
    """
    stops = np.cumsum(sizes)
    soft = np.flatnonzero(ends[np.minimum(ids, len(ends) - 1)]) + 1
    known = np.union1d(soft, stops)
    gaps = np.diff(known, prepend=0)
    wide = np.flatnonzero(gaps > LONG_SENTENCE)
    inner = [np.arange(known[i] - gaps[i] + LONG_SENTENCE, known[i], LONG_SENTENCE) for i in wide]
    points = np.union1d(known, np.concatenate([known[:0], *inner]))
    cost = np.full(len(points), HARD_CUT)
    cost[np.searchsorted(points, soft)] = SENTENCE_CUT
    cost[np.searchsorted(points, stops)] = 0
    return points, cost


def best_cuts(points: np.ndarray, cost: np.ndarray, length: int) -> list[int]:
    """Ends of the windows, the last point included, with the least padding plus penalties.

    A window from i to j costs ``length - (j - i) + cost[j]``.  Without the parts that only
    j decides, each i stands for ``best[i] + i``; the queue holds those in reach, rising.
    """
    at, price = [0, *points.tolist()], [0, *cost.tolist()]
    best, back = [0] * len(at), [0] * len(at)
    queue = deque([(0, 0)])
    for j in range(1, len(at)):
        end = at[j]
        while end - at[queue[0][1]] > length:
            queue.popleft()
        value, i = queue[0]
        best[j], back[j] = value + length - end + price[j], i
        value = best[j] + end
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def tail_cuts(start: int, stop: int, length: int) -> list[int]:
    """Ends for what is left after the last full window: one padded sequence, or several
    whose lengths are powers of two and need no padding, if their cuts cost less."""
    rest = stop - start
    parts = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    if (len(parts) - 1) * HARD_CUT < length - rest:
        return (start + np.cumsum(parts)).tolist()
    return [stop]


class Packer:
    """Packs the documents of one task as they come; keeps less than two windows between calls."""

    def __init__(self, ends: np.ndarray, length: int, first: int):
        self.ends, self.length, self.sequence = ends, length, first
        self.kept: list[tuple[int | None, int, np.ndarray, int]] = []

    def add(self, documents: list[tuple[int | None, np.ndarray]], last: bool = False) -> Iterator[tuple]:
        """Pieces (doc_id, start, ids, doc_tokens, sequence_id, offset) of the windows now settled."""
        parts = self.kept + [(key, 0, ids, len(ids)) for key, ids in documents if len(ids)]
        self.kept = []
        if not parts:
            return
        sizes = np.array([len(p[2]) for p in parts])
        starts = np.cumsum(sizes) - sizes
        total = int(sizes.sum())
        cuts = best_cuts(*cut_points(np.concatenate([p[2] for p in parts]), self.ends, sizes), self.length)
        settled = cuts[-2] if len(cuts) > 1 else 0
        cuts = cuts[:-1] + (tail_cuts(settled, total, self.length) if last else [])
        begin = k = 0
        for end in cuts:
            place = begin
            while place < end:
                key, before, ids, whole = parts[k]
                a, b = place - int(starts[k]), min(end - int(starts[k]), len(ids))
                yield key, before + a, ids[a:b], whole, self.sequence, place - begin
                place += b - a
                k += b == len(ids)
            begin, self.sequence = end, self.sequence + 1
        if not last:
            a = settled - int(starts[k])
            self.kept = [(parts[k][0], parts[k][1] + a, parts[k][2][a:], parts[k][3]), *parts[k + 1 :]]


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = 2048,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pieces of token ids, each with its place in its document and in a sequence.

    Each document is its text's ids and then ``end_id``.  Every id lies in one piece; a null
    or empty text is ``end_id`` alone, repeated rows are packed each time, and other columns
    don't count.  Each task packs its own rows in their order; its number is in the high
    bits of ``sequence_id``.  Long texts spread over as many sequences as they need.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        packer = Packer(sentence_ends(tokenizer), length, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], "<u4")

        def table(pieces: Iterator[tuple]) -> pa.RecordBatch:
            rows = [(k, s, ids.tobytes(), n, q, o) for k, s, ids, n, q, o in pieces]
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                documents = [(k, np.append(x, end)) for k, x in zip(part.column(0).to_pylist(), ids, strict=True)]
                yield table(packer.add(documents))
        yield table(packer.add([], last=True))

    return docs.select(key, text).mapInArrow(pack, PIECES)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every document lie in sequences of 2048."""
    return piece_digests(read_table(spark, tables_dir, "documents"))


def piece_digests(docs: DataFrame) -> DataFrame:
    """Pack documents for a byte-level tokenizer, with a checksum in place of the ids."""
    packed = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return packed.selectExpr(
        "doc_id",
        "start",
        "CAST(length(ids) / 4 AS long) AS length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
