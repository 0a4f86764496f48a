"""Align the tokens of two tokenizers over a corpus, by inverted bitmaps of token pairs.

Both tokenizers cover the same bytes.  Where tokens of both end together, the text is cut into
groups, and the two tokens are linked.  Documents are numbered in blocks.  Each pair of linked
tokens has a small bitmap of the documents of a block that hold it, and further bitmaps, the
multiplicity planes, with the binary digits of how often beyond once.  Bitmaps of different
blocks never overlap, so putting them side by side is their union, and the sizes add up to the
pair's counts in the corpus.  The same bitmaps then carry a pair's counts back to its documents.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgrid.llm.pieces import PieceEncoder, tokenizer_file
from sparkgrid.session import scratch_path
from sparkgrid.sources.tables import read_table

#: Documents of a block, and letters after which it ends early.
BLOCK, LETTERS = 4096, 8_000_000
#: A bitmap with fewer documents is kept as their places, two bytes each.
_SPARSE = BLOCK // 16
_CUT = re.compile(r"(?<=\S) ")
#: White space with a space after it, where texts aren't cut.
_LOOSE = [c + " " for c in map(chr, range(0x3001)) if c.isspace()]
_LOOSE_ASCII = [x for x in _LOOSE if x.isascii()]


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 letters stand for themselves, the other bytes for the letters from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(others)}


class Aligner:
    """Aligned tokens of the parts between single spaces, each worked out once; at most ``most`` are kept."""

    def __init__(self, byte_file: str, piece_file: str, most: int = 600_000):
        from sentencepiece import SentencePieceProcessor

        self.left = PieceEncoder(byte_file, most)
        self.left.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        letters = byte_letters()
        names = sorted(self.left.tokenizer.get_vocab(with_added_tokens=True).items(), key=lambda x: x[1])
        self.left_bytes = [bytes(letters.get(c, 63) for c in name) for name, _ in names]
        self.right = SentencePieceProcessor(model_file=piece_file)
        self.right_bytes = [self._piece_bytes(self.right.id_to_piece(i)) for i in range(self.right.get_piece_size())]
        self.space = self.right.piece_to_id("▁")
        self.left_sizes, self.right_sizes = ([*map(len, x)] for x in (self.left_bytes, self.right_bytes))
        self.names = [str(i) for i in range(max(len(self.left_bytes), len(self.right_bytes)))]
        self.most = most
        self.forget()

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        if m := re.fullmatch("<0x([0-9A-F]{2})>", piece):
            return bytes([int(m[1], 16)])
        return piece.replace("▁", " ").encode()

    def forget(self) -> None:
        self.left.clear()
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        #: For each part: tokens of both, where its links begin and end, and whether the bytes differ.
        self.sizes = np.zeros((0, 5), np.int64)
        self.links = np.zeros(0, np.int64)

    def align(self, a: list[int], b: list[int], links: array) -> str:
        """The groups as text; adds a number to ``links`` for each pair of tokens that end together."""
        names = self.names
        if len(a) == 1 or len(b) == 1:
            links.append(a[-1] << 32 | b[-1])
            return f"{','.join([names[x] for x in a])}|{','.join([names[x] for x in b])}"
        groups, left, right, end, other, j = [], [], [], 0, 0, 0
        for token in a:
            end += self.left_sizes[token]
            left.append(names[token])
            while other < end:
                last = b[j]
                other += self.right_sizes[last]
                right.append(names[last])
                j += 1
            if other == end:
                groups.append(f"{','.join(left)}|{','.join(right)}")
                links.append(token << 32 | last)
                left, right = [], []
        return ";".join(groups)

    def learn(self, parts: set[str]) -> None:
        new = list(parts - self.known.keys())
        if len(new) + len(self.known) > self.most:
            self.forget()
            new = list(parts)
        links, sizes, start = array("q"), array("q"), len(self.links)
        left, right, align = self.left_bytes.__getitem__, self.right_bytes.__getitem__, self.align
        self.known.update(zip(new, range(len(self.groups), len(self.groups) + len(new)), strict=True))
        for part, b in zip(new, self.right.encode(new, num_threads=1), strict=True):
            a, b, before = array("I", self.left[part]).tolist(), b or [self.space], len(links)
            whole = b" " + part.encode()
            same = b"".join(map(left, a)) == whole == b"".join(map(right, b))
            self.groups.append(align(a, b, links) if same else "")
            sizes.extend((len(a), len(b), start + before, start + len(links), not same))
        self.left.clear()
        self.sizes = np.concatenate([self.sizes, np.array(sizes, np.int64).reshape(-1, 5)])
        self.links = np.concatenate([self.links, np.array(links, np.int64)])

    def read(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """Tokens of both, links, a digest of the groups and the linked pairs of each text."""
        cut = [self.parts(t) if t else [] for t in texts]
        self.learn(set().union(*cut))
        at = [self.known[x] for parts in cut for x in parts]
        groups = [self.groups[x] for x in at]
        a, b, begin, end, differ = self.sizes[at].T
        count = end - begin
        links = self.links[np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())]
        bounds = np.cumsum([0, *map(len, cut)])
        n_a, n_b, n_links, bad = (np.concatenate([[0], np.cumsum(x)])[bounds] for x in (a, b, count, differ))
        for i, (first, last) in enumerate(pairwise(bounds.tolist())):
            if first == last or bad[i + 1] > bad[i]:
                yield 0, 0, 0, "", links[:0]
                continue
            digest = hashlib.sha256(";".join(groups[first:last]).encode()).hexdigest()
            pairs = links[n_links[i] : n_links[i + 1]]
            yield int(n_a[i + 1] - n_a[i]), int(n_b[i + 1] - n_b[i]), len(pairs), digest, pairs

    @staticmethod
    def parts(text: str) -> list[str]:
        """A text cut at spaces after other letters than white space; no token of either crosses these."""
        if text[0] != " " and not any(x in text for x in (_LOOSE_ASCII if text.isascii() else _LOOSE)):
            return text.split(" ")
        first, *rest = _CUT.split(" " + text)
        return [first[1:], *rest]


@cache
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """One aligner for each two files and process."""
    return Aligner(byte_file, piece_file)


def bitmap(places: np.ndarray) -> bytes:
    """A bitmap of rising places in a block; a sparse one lists them."""
    if len(places) < _SPARSE:
        return places.astype("<u2").tobytes()
    bits = np.zeros(BLOCK, np.uint8)
    bits[places] = 1
    return np.packbits(bits).tobytes()


def places(bits: bytes) -> np.ndarray:
    """The places in a bitmap."""
    if len(bits) < 2 * _SPARSE:
        return np.frombuffer(bits, "<u2").astype(np.int64)
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8)))


def postings(found: list[np.ndarray]) -> Iterator[tuple[int, int, np.ndarray]]:
    """(pair, plane, places) of every pair that texts of a block hold.

    Plane 0 has the texts that hold the pair; plane k has those with digit k - 1 in the number of
    links beyond the first.
    """
    pairs, pair = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_inverse=True)
    place = np.repeat(np.arange(len(found)), [len(x) for x in found])
    held, times = np.unique(pair * BLOCK + place, return_counts=True)
    more = times - 1
    for plane in range(1 + int(more.max(initial=0)).bit_length()):
        rows = held[more >> plane - 1 & 1 > 0] if plane else held
        owner = rows // BLOCK
        starts = [*np.flatnonzero(np.diff(owner, prepend=-1)).tolist(), len(owner)]
        for a, b in pairwise(starts):
            yield int(pairs[owner[a]]), plane, rows[a:b] % BLOCK


_FOUND = "n_a long, n_b long, n_links long, groups_sha256 string"
_POSTING = "pair long, plane int, size int, bits binary"


def index_pairs(docs: DataFrame, byte_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A written table with a row for each document, and one for each bitmap (``pair`` isn't null).

    ``block`` and ``place`` number the documents; a bitmap belongs to its whole block.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, block = aligner(byte_file, piece_file), TaskContext.get().partitionId() << 32
        keys, rows, letters = [], [], 0

        def written() -> pa.RecordBatch:
            held = [(pair, plane, len(x), bitmap(x)) for pair, plane, x in postings([r[4] for r in rows])]
            left, right = len(rows), len(held)
            columns = [pa.array([block] * (left + right)), pa.array([*range(left), *[None] * right], pa.int32())]
            columns.append(pa.concat_arrays([*keys, pa.nulls(right, keys[0].type)]))
            for k, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string())):
                columns.append(pa.array([*(r[k] for r in rows), *[None] * right], kind))
            for k, kind in enumerate((pa.int64(), pa.int32(), pa.int32(), pa.binary())):
                columns.append(pa.array([*[None] * left, *(h[k] for h in held)], kind))
            return pa.RecordBatch.from_arrays(columns, names)

        names = ["block", "place", "key", "n_a", "n_b", "n_links", "groups_sha256", "pair", "plane", "size", "bits"]
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = part.column(1).to_pylist()
                keys.append(part.column(0))
                rows.extend(known.read(texts))
                letters += sum(len(t or "") for t in texts)
                if len(rows) > BLOCK - 256 or letters > LETTERS:
                    yield written()
                    keys, rows, letters, block = [], [], 0, block + 1
        if rows:
            yield written()

    path = scratch_path(docs.sparkSession, "pairs")
    found = docs.select(key, text).mapInArrow(run, f"block long, place int, key {kind}, {_FOUND}, {_POSTING}")
    found.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def pair_counts(index: DataFrame) -> DataFrame:
    """(a, b, documents, links, best) of every pair of tokens that end together somewhere.

    ``best`` pairs have the most links of all with the same token ``b``, ties included.
    """
    counts = index.where("pair IS NOT NULL").groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("size"))).alias("documents"),
        F.expr("sum(IF(plane = 0, size, shiftleft(CAST(size AS long), plane - 1)))").alias("links"),
    )
    counts = counts.selectExpr("shiftright(pair, 32) AS a", "pair & 4294967295 AS b", "documents", "links")
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(most, "b").select("a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def _score(part: pd.DataFrame) -> pd.DataFrame:
    """Sums over the links of each document of one block."""
    best, total = np.zeros(BLOCK, np.int64), np.zeros(BLOCK, np.int64)
    times = np.int64(1) << np.maximum(part["plane"].to_numpy(np.int64) - 1, 0)
    at = [places(x) for x in part["bits"]]
    row = np.repeat(np.arange(len(at)), [len(x) for x in at])
    at = np.concatenate(at)
    np.add.at(best, at, (times * part["best"].to_numpy())[row])
    np.add.at(total, at, (times * part["links"].to_numpy())[row])
    held = np.unique(at)
    return pd.DataFrame({"block": part["block"].iloc[0], "place": held, "n_best": best[held], "count_sum": total[held]})


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens, groups and links of every text, and how common its links are in the whole corpus.

    ``byte_file`` is a byte-level tokenizer (a), which gets the text after a space, and
    ``piece_file`` a sentencepiece model (b), which adds that space itself.  ``n_best`` counts the
    links that are the most common ones of their token b, and ``count_sum`` adds up the
    corpus-wide counts of all links.  Null and empty texts, and texts that b can't give back byte for
    byte, have no tokens.  Repeated rows count each, null keys are allowed, other columns don't
    count, and an empty table gives an empty one.
    """
    index = index_pairs(docs, byte_file, piece_file, key, text)
    counts = pair_counts(index).selectExpr("shiftleft(a, 32) | b AS pair", "links", "best")
    held = index.where("pair IS NOT NULL").select("block", "pair", "plane", "bits").join(counts, "pair")
    scores = held.groupBy("block").applyInPandas(_score, "block long, place int, n_best long, count_sum long")
    rows = index.where("pair IS NULL").join(scores, ["block", "place"], "left")
    return rows.select(
        F.col("key").alias(key), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",  # a group ends with one link
        F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"),
        "groups_sha256",
    )


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two public tokenizers cut every document, and how usual its token pairs are."""
    docs = read_table(spark, tables_dir, "documents")
    return align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
