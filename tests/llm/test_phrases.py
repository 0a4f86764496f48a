"""Phrases against a plain count of all runs of words."""

import re
from collections import Counter, defaultdict

import numpy as np

from sparkgrid.llm import phrases


def plain(rows, longest=3, least=10, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, n in counts.items():
        candidates = {p: a for p, a in n.items() if a >= least and len(p) > 1}
        kept = []
        for p, a in candidates.items():
            longer = [b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= 50 * a for b in longer):
                continue
            cuts = [(1000000 * a * a // (n[p[:k]] * n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def made_rows():
    """Made up: random words with some fixed phrases, marks and odd white space between them."""
    random, rows = np.random.default_rng(2), []
    parts = ["New York", "new york city", "a b", "a  b", "a\tb", "x", "y", "é Ü", "r2 d2 c3 p4", "one, two", "z\n", "z\x0bz", "漢 字", "a a a"]
    for n in range(400):
        text = " ".join(random.choice(parts, random.integers(0, 12)))
        rows.append(([None, "und", "en", "longname-a", "longname-b"][n % 5], text))
    return [*rows, ("en", None), ("en", ""), ("fr", " .,"), *[("en", "only here twice")] * 9, *[("de", "ten times over")] * 10]


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    rows = made_rows()
    frame = spark.createDataFrame([(a, b, 1, "x") for a, b in rows], "lang string, text string, n int, phrase string").repartition(3)
    assert sorted(map(tuple, phrases.find_phrases(frame).collect())) == plain(rows)
    monkeypatch.setattr(phrases, "TEXT_BYTES", 100)
    found = phrases.find_phrases(frame, longest=4, least=3, top=7).collect()
    assert sorted(map(tuple, found)) == plain(rows, 4, 3, 7)
    assert phrases.find_phrases(frame.limit(0)).count() == 0
