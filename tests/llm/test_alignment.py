"""Token alignment against a plain version that encodes every whole text at once."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from sparkgrid.llm import alignment
from sparkgrid.llm.pieces import tokenizer_file

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Made up: white space of all kinds, special strings, letters of many scripts and the piece mark itself.
ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "x\n  y\n\n", "\t\tz  ", "<|endoftext|> <s></s> <unk>", "<0x0A>",
    "piece ▁mark", "a▁ b", "é ü ñ 漢字 🙂", "a\x00b \x1c c", "a  b 　c", "x" * 600, "Don't stop!! 12,345.678",
]


def plain(texts: list[str | None]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    left, right = Tokenizer.from_file(tokenizer_file(A)), SentencePieceProcessor(model_file=tokenizer_file(B))
    left.encode_special_tokens = True
    letters, found, counts = alignment.byte_letters(), [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = left.encode(whole.decode(), add_special_tokens=False) if text else None
        b = right.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in t) for t in a.tokens] if a else []
        names = [right.id_to_piece(x) for x in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if right.is_byte(x) else p.replace("▁", " ").encode() for x, p in zip(b, names, strict=True)]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append((0, 0, [], []))
            continue
        a_ends, b_ends = np.cumsum([*map(len, a_bytes)]).tolist(), np.cumsum([*map(len, b_bytes)]).tolist()
        links = [(x, y) for x, e in zip(a.ids, a_ends, strict=True) for y in [b[b_ends.index(e)] if e in b_ends else None] if y is not None]
        groups, start = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            sides = [[x for x, e in zip(ids, ends, strict=True) if start < e <= end] for ids, ends in ((a.ids, a_ends), (b, b_ends))]
            groups.append("|".join(",".join(map(str, x)) for x in sides))
            start = end
        counts.update(links)
        found.append((len(a.ids), len(b), groups, links))
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n_a, n_b, groups, links in found
    ]


@pytest.mark.parametrize("block", [4096, 512])
def test_all_columns_equal_those_of_whole_texts(spark, monkeypatch, sf_small, block):
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").limit(150).collect()]
    texts += [" ".join(np.random.default_rng(4).choice([x for x in ODD if x and len(x) < 99], 200)), "the " * 700]
    monkeypatch.setattr(alignment, "LETTERS", 100 * block)
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, pair int, key string")
    found = alignment.align_tokens(frame.repartition(3), tokenizer_file(A), tokenizer_file(B)).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == plain(texts)
    assert [r.doc_id for r in sorted(found)] == list(range(len(texts)))


def test_empty_table_null_keys_and_repeated_rows(spark):
    frame = spark.createDataFrame([(None, "one two"), (None, "one two"), (3, "two")], "doc_id long, text string")
    found = alignment.align_tokens(frame, tokenizer_file(A), tokenizer_file(B))
    assert sorted((r.doc_id or 0, r.count_sum) for r in found.collect()) == [(0, 5), (0, 5), (3, 3)]
    assert alignment.align_tokens(frame.limit(0), tokenizer_file(A), tokenizer_file(B)).count() == 0


def test_bitmaps_give_their_places_back():
    for n in (1, 255, 256, 4096):
        held = np.sort(np.random.default_rng(n).choice(alignment.BLOCK, n, replace=False))
        assert (alignment.places(alignment.bitmap(held)) == held).all()
