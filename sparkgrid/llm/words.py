"""Words and simple statistics of many texts at once, from the bytes of an Arrow column.

A word is a longest run of bytes other than ASCII white space.  Words are hashed to 64
bits, eight bytes at a time, so nothing is done for each word in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = (values ^ (values >> np.uint64(32))) * _A
    values = (values ^ (values >> np.uint64(29))) * _B
    return values ^ (values >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of the bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, np.uint64, padded.data, strides=(1,))
    found = mix(lengths.astype(np.uint64))
    rows, at, left = np.arange(len(starts)), starts, lengths
    while len(rows):
        found[rows] = mix(found[rows] + (eights[at] & _MASKS[np.minimum(left, 8)]))
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return found


@dataclass
class Texts:
    """Some texts: their bytes, where each begins, and where their words lie.

    ``bounds`` are text i's bytes from ``bounds[i]`` to ``bounds[i + 1]``, and ``words`` likewise
    its words among ``starts`` and ``lengths``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    words: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[self.bounds])

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Sum of the words' values in each text."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.words])

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self)), np.diff(self.words))

    def hashes(self, lower: bool = False) -> np.ndarray:
        return hash_spans(LOWER[self.data] if lower else self.data, self.starts, self.lengths)


def _texts(column: pa.Array) -> Texts:
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    inside = ~SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    before[edges], after[edges - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Texts(data, bounds, starts, ends - starts, np.searchsorted(starts, bounds))


def read_texts(column: pa.Array, most: int = 4 << 20) -> Iterator[tuple[int, int, Texts]]:
    """(first row, rows, texts) in parts of about ``most`` bytes, or one longer text.  Null: empty."""
    sizes = np.asarray(pc.binary_length(column.fill_null("")), np.int64)
    part = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(column)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield a, b - a, _texts(column.slice(a, b - a))


def windows(texts: Texts, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of each run of ``size`` words within a text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    found = hashes[:n]
    for k in range(1, size):
        found = mix(found) + hashes[k : n + k]
    owner = texts.owner()
    first = np.flatnonzero(owner[:n] == owner[size - 1 :])
    return first, mix(found[first])


def repeated_words(texts: Texts, hashes: np.ndarray, size: int = 3) -> np.ndarray:
    """Words of each text that lie in a run of ``size`` words found twice or more in it."""
    first, runs = windows(texts, hashes, size)
    keys = mix(runs + texts.owner()[first].astype(np.uint64) * _B)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    marked = np.zeros(len(hashes), np.int64)
    for k in range(size):
        marked[first[twice] + k] = 1
    return texts.per_word(marked)


def repeated_lines(texts: Texts) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    out = np.zeros(len(texts), np.int64)
    raw = texts.data.tobytes()
    for i in np.flatnonzero(texts.count(texts.data == 10)):
        lines = raw[texts.bounds[i] : texts.bounds[i + 1]].split(b"\n")
        if len(set(lines)) < len(lines):
            full = [x for x in lines if x and not x.isspace()]
            out[i] = len(full) - len(set(full))
    return out
