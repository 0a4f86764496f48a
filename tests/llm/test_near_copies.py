"""Near copies found by signatures against a comparison of all full sets."""

import re

import numpy as np
import pytest

from sparkgrid.llm import signature_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, component_id string, mark string"


def plain(texts: dict[int, str], percent: int = 80) -> dict[int, tuple[int, int, bool]]:
    """All pairs of full sets, and the least key that links lead to."""
    sets = {}
    for i, t in texts.items():
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in t))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i], label[i] == i) for i in texts}


def made_texts() -> list[str | None]:
    """Made up: families of near copies around the threshold, and texts that are mostly one passage."""
    random = np.random.default_rng(11)

    def words(n: int) -> list[str]:
        return [f"w{x}" for x in random.integers(0, 5000, n)]

    made: list[str | None] = ["", None, " \n", "a", "A", "a b c", "a  B\tc", "x" * 4000]
    for family in range(8):
        base = words(80 + 30 * family)
        for n in range(14):
            copy = list(base)
            for at in random.integers(0, len(copy), n % 8):
                copy[at] = f"new{random.integers(1e9)}"
            made.append(" ".join(copy))
    passage = words(100)
    made += [" ".join(passage + words(40)) for _ in range(40)]
    return made


@pytest.mark.parametrize("chunk", [1000, 5])
def test_every_link_is_found_and_one_of_each_group_stays(spark, monkeypatch, chunk):
    monkeypatch.setattr(signature_join, "CHUNK", chunk)
    made = made_texts()
    frame = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(made)], DOCS).repartition(5)
    found = signature_join.mark_near_copies(frame).collect()
    want = plain({i: t or "" for i, t in enumerate(made)})
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == want


def test_rows_without_a_key_repeated_rows_and_an_empty_table(spark):
    words = [f"w{n}" for n in range(112)]
    rows = [(1, words[:100]), (None, words[5:105]), (2, words[10:110]), (2, words[10:110]), (None, ["other"])]
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    found = sorted((tuple(r) for r in signature_join.mark_near_copies(frame).collect()), key=repr)
    assert found == sorted(
        [(1, 97, 1, True), (None, 97, 1, False), (2, 97, 1, False), (2, 97, 1, False), (None, 1, None, True)], key=repr
    )
    assert signature_join.mark_near_copies(frame.limit(0)).count() == 0


def test_signatures_agree_as_often_as_sets_overlap():
    random = np.random.default_rng(1)
    grams = random.integers(0, 1 << 63, 1200).astype(np.uint64)
    both = np.concatenate([grams[:1000], grams[200:]])
    shared = []
    for _ in range(20):
        signed = signature_join.signatures(both * np.uint64(random.integers(1 << 40) * 2 + 1), np.array([0, 1000, 2000]))
        shared.append((signed[0] == signed[1]).mean())
    assert abs(np.mean(shared) - 800 / 1200) < 0.05
