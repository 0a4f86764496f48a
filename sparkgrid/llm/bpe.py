"""Encode and decode texts, with chunks that documents share encoded once.

Texts are cut into chunks where a rolling hash of the bytes before a space says so, so a
passage gives the same chunks in whatever document it lies.  Each chunk is encoded once
in a process.  Every join of two chunks is then checked: the words at the join are encoded
together, and while the ids differ from those at the ends of the chunks, the window
around the join grows and replaces them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparkgrid.llm.pieces import PieceEncoder, piece_encoder, tokenizer_file
from sparkgrid.sources.tables import read_table

#: Bytes that the rolling hash sees, and the mean number of spaces from cut to cut.
WINDOW, SPACES = 12, 128
_POWERS = np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, WINDOW + 1, dtype=np.uint64)


def chunks(text: str) -> list[str]:
    """Cut a text before the spaces at which the hash of the last ``WINDOW`` bytes is low."""
    data = text.encode()
    view = np.frombuffer(data, np.uint8)
    spaces = np.flatnonzero(view == 32)
    spaces = spaces[spaces >= WINDOW]
    spaces = spaces[view[spaces - 1] > 32]
    if not len(spaces):
        return [text]
    rolling = np.zeros(len(spaces), np.uint64)
    for back, power in enumerate(_POWERS, 1):
        rolling += view[spaces - back] * power
    cuts = spaces[(rolling >> np.uint64(32)) % np.uint64(SPACES) == 0].tolist()
    return [data[a:b].decode() for a, b in zip([0, *cuts], [*cuts, len(data)], strict=True)]


class ChunkEncoder:
    """Encodes texts by chunks; remembers at most ``most`` characters of them."""

    def __init__(self, pieces: PieceEncoder, most: int = 20_000_000):
        self.pieces, self.most, self.held = pieces, most, 0
        self.known: dict[str, np.ndarray] = {}
        self.agreed: dict[tuple[str, str], bool] = {}

    def learn(self, found: set[str]) -> None:
        new = list(found - self.known.keys())
        if self.held + sum(map(len, new)) > self.most:
            self.known, self.agreed, self.held, new = {}, {}, 0, list(found)
        self.held += sum(map(len, new))
        self.known.update(zip(new, self.pieces.encode(new), strict=True))

    def joins(self, left: str, right: str) -> bool:
        """Whether the words at a join have the same ids together as apart."""
        pair = (left[left.rfind(" ") :] if " " in left else left, right[: right.find(" ", 1) % (len(right) + 1)])
        if pair not in self.agreed:
            apart = b"".join(map(self.pieces.encode_bytes, pair))
            self.agreed[pair] = apart == self.pieces.plain("".join(pair))
        return self.agreed[pair]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        cut = [chunks(t) for t in texts]
        self.learn({c for parts in cut for c in parts})
        return [self.mend(parts) for parts in cut]

    def mend(self, parts: list[str]) -> np.ndarray:
        """Ids of the joined chunks; a join that doesn't agree makes its two chunks one."""
        whole, ids = parts[:1], [self.known[parts[0]]]
        for right in parts[1:]:
            if self.joins(whole[-1], right):
                whole.append(right)
                ids.append(self.known[right])
            else:
                whole[-1] += right
                ids[-1] = np.array(self.pieces.tokenizer.encode(whole[-1], add_special_tokens=False).ids, "<u4")
        return np.concatenate(ids)


@cache
def chunk_encoder(path: str) -> ChunkEncoder:
    """One encoder for each file and process."""
    return ChunkEncoder(piece_encoder(path))


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids, decoded) of every whole text, as the tokenizer itself gives them.

    ``ids`` are little-endian unsigned 32-bit integers.  Null and empty texts have no ids and
    decode to an empty text.  Repeated rows stay, and other columns don't count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer)
        decode = encoder.pieces.tokenizer.decode
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                back = [decode(x.tolist(), skip_special_tokens=False) for x in ids]
                columns = [part.column(0), pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(back, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "ids", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"key {kind}, ids binary, decoded string").withColumnRenamed("key", key)


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return encoded.selectExpr(
        "doc_id",
        "CAST(length(ids) / 4 AS long) AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
