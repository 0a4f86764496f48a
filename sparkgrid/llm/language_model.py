"""Score texts by a hierarchical Pitman-Yor model of their words.

A word's probability depends on the word before it, its context; a text's first word follows
the end of another.  Each context is a restaurant; the restaurants share a parent over all
words, whose own base is even over the known words and one more, which stands for every
unknown word.  Customers are seated anew in each Gibbs sweep, by the tables that the sweep
before it left in all restaurants, and the probabilities of the sweeps are averaged.

A lone customer always has one table, so sweeps only seat pairs of words met twice or more.

Pairs of a context and its next word are dealt to a square grid of homes: the context gives the
row and the word the column, so no frequent word has all its pairs in one home.  Totals of a
context or word are kept by one home of its row or column.  Homes send each other whole arrays,
sorted by the words' hashes, so a sweep moves one small number for each word that a home knows.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgrid.llm.features import id_remainder
from sparkgrid.llm.words import Texts, read_texts
from sparkgrid.session import PassingTables
from sparkgrid.sources.tables import read_table

#: The discount counts whole quarters, so that homes can send them.
DISCOUNT, STRENGTH = 0.75, 1.0
BURN_IN, SWEEPS = 2, 4
#: Stands for the end of a text among the word hashes.
END = np.uint64(1)
#: Homes in a row of the grid at least, and bytes of text for each home beyond that.
LEAST_SIDE, HOME_BYTES = 8, 16 << 20
#: Tokens that are sorted and sent together.
TOGETHER = 3_000_000
MESSAGE = "home long, sender long, kind string, data binary, guests double, tables double"


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, context, tokens of each text): every text's words and then its end."""
    hashes = np.maximum(texts.hashes(lower=True), np.uint64(2))
    count = np.diff(texts.words) + 1
    word = np.full(count.sum(), END)
    word[np.arange(len(hashes)) + texts.owner()] = hashes
    return word, np.concatenate([[END], word[:-1]]), count


def seat(customers: np.ndarray, pull: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Tables taken by the customers of each dish, if a new table draws with weight ``pull``."""
    tables = np.minimum(customers, 1).astype(float)
    steps, busy = 64, np.flatnonzero(customers > 1)
    for n in range(1, steps):
        busy = busy[customers[busy] > n]
        if not len(busy):
            return tables
        new = pull[busy] / (pull[busy] + n - DISCOUNT * tables[busy])
        tables[busy] += random.random(len(busy)) < new
    busy = busy[customers[busy] > steps]  # new tables are rare by now, and come like a Poisson process
    more = pull[busy] * np.log((customers[busy] + pull[busy]) / (steps + pull[busy]))
    tables[busy] = np.minimum(tables[busy] + random.poisson(more), customers[busy])
    return tables


def _small(values: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max()))) if len(values) else values.astype(np.uint8)


def _message(home: int, sender: int, kind: str, *data: object, guests: float = 0.0, tables: float = 0.0) -> tuple:
    return int(home), int(sender), kind, pickle.dumps(data, 5), float(guests), float(tables)


def _received(frame: pd.DataFrame, kind: str) -> list[tuple]:
    """(sender, *data) of the messages of a kind, by sender."""
    found = frame[frame["kind"] == kind].sort_values("sender")
    return [(sender, *pickle.loads(data)) for sender, data in zip(found["sender"], found["data"], strict=True)]


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0)


def _at_homes(messages: DataFrame, homes: int, work: Callable[[int, pd.DataFrame], list[tuple]]) -> DataFrame:
    """What the homes send after they have read their messages."""

    def run(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(work(int(key[0]), frame), columns=["home", "sender", "kind", "data", "guests", "tables"])

    return messages.repartition(homes, "home").groupBy("home").applyInPandas(run, MESSAGE)


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of sorted keys starts."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(new)


def _deal(docs: DataFrame, side: int, scoring: bool) -> DataFrame:
    """The pairs of many texts at once, sent to their homes, each with its number of training tokens.

    For scoring, the texts of each of its tokens come along, and one home gets the list of texts.
    """

    def messages(part: int, texts: list[tuple]) -> Iterator[tuple]:
        word, context, count, ids, out, train = (np.concatenate(x) for x in zip(*texts, strict=True))
        doc = np.repeat(np.arange(len(count), dtype=np.uint32), count)
        home = ((context % np.uint64(side)) * np.uint64(side) + word % np.uint64(side)).astype(np.uint32)
        order = np.lexsort((word, context))
        order = order[np.argsort(_small(home)[order], kind="stable")]
        word, context, doc, home = word[order], context[order], doc[order], home[order]
        first = _starts(context, word)
        n = np.add.reduceat(train[doc].astype(np.int64), first)
        ends = np.append(first, len(word))
        cuts = _starts(home[first])
        for a, b in zip(cuts, np.append(cuts[1:], len(first)), strict=True):
            pairs = first[a:b]
            tokens_of = (_small(np.diff(ends[a : b + 1])), _small(doc[ends[a] : ends[b]])) if scoring else ()
            yield _message(home[pairs[0]], part, "pairs", context[pairs], word[pairs], _small(n[a:b]), *tokens_of)
        if scoring:
            yield _message(home[0], part, "texts", ids, out, count)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, texts, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            ids, out = (np.array(batch.column(k).to_pylist(), object) for k in (0, 1))
            train = np.array([x is False for x in out], bool)
            for start, rows, some in read_texts(batch.column(2)):
                texts.append((*tokens(some), *(x[start : start + rows] for x in (ids, out, train))))
                size += len(texts[-1][0])
                if size >= TOGETHER:
                    yield from sent(messages(part, texts))
                    part, texts, size = part + 1, [], 0
        if texts:
            yield from sent(messages(part, texts))

    def sent(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        names = ["home", "sender", "kind", "data", "guests", "tables"]
        for row in found:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names)

    source = docs.select(F.col("doc_id").cast("long"), "held_out", "text")
    return source.mapInArrow(run, MESSAGE)


def _merged(parts: list[tuple]) -> tuple[np.ndarray, ...]:
    """(contexts, words, context of each pair, word of each pair, training tokens, pair of each sent pair)."""
    context, word, n = (np.concatenate([p[k] for p in parts]) for k in (1, 2, 3))
    order = np.lexsort((word, context))
    context, word = context[order], word[order]
    first = _starts(context, word)
    n = np.add.reduceat(n[order].astype(np.int64), first)
    pair = np.empty(len(order), np.int64)
    pair[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
    contexts, c = np.unique(context[first], return_inverse=True)
    words, w = np.unique(word[first], return_inverse=True)
    return contexts, words, c, w, n, pair


def _keepers(home: int, side: int) -> dict[str, list[int]]:
    """The homes that keep the totals of a home's contexts and words, by rising hashes."""
    row, column = divmod(home, side)
    return {"context": [row * side + k for k in range(side)], "word": [k * side + column for k in range(side)]}


def _count(side: int) -> Callable[[int, pd.DataFrame], list[tuple]]:
    """Keep the pairs that are met twice or more, and tell the keepers of all contexts and words."""

    def work(home: int, frame: pd.DataFrame) -> list[tuple]:
        contexts, words, c, w, n, _ = _merged(_received(frame, "pairs"))
        busy, sent, cuts = n > 1, [], {}
        for kind, keys, of in (("context", contexts, c), ("word", words, w)):
            share = (keys >> np.uint64(32)) * np.uint64(side) >> np.uint64(32)
            cut = cuts[kind] = np.searchsorted(share, np.arange(side + 1))
            sums = [_small(np.bincount(of, x, len(keys)).astype(np.int64)) for x in (n, n == 1, busy)]
            for keeper, a, b in zip(_keepers(home, side)[kind], cut, cut[1:], strict=False):
                sent.append(_message(keeper, home, kind, keys[a:b], *(x[a:b] for x in sums)))
        return [*sent, _message(home, home, "busy", _small(c[busy]), _small(w[busy]), _small(n[busy]), cuts)]

    return work


def _keep(home: int, frame: pd.DataFrame) -> list[tuple]:
    """Sum up what the homes tell of each context or word, and note where each home's ones are."""
    kept = []
    for kind in ("context", "word"):
        if parts := _received(frame, kind):
            keys, at = np.unique(np.concatenate([p[1] for p in parts]), return_inverse=True)
            sums = [_small(np.bincount(at, np.concatenate([p[k] for p in parts]), len(keys)).astype(np.int64)) for k in (2, 3, 4)]
            size = {"guests": sums[0].sum(), "tables": (sums[0] > 0).sum()} if kind == "word" else {}
            kept.append(_message(home, home, f"kept {kind}", [(p[0], len(p[1])) for p in parts], _small(at), *sums, **size))
    return kept


def _total(sweep: int, pull: float, last: bool) -> Callable[[int, pd.DataFrame], list[tuple]]:
    """Answer the homes with the tables of their contexts, and what their words hold in the parent, in quarters."""

    def work(home: int, frame: pd.DataFrame) -> list[tuple]:
        sent = []
        for kind in ("context", "word"):
            for _, senders, at, customers, lone, more in _received(frame, f"kept {kind}"):
                if news := _received(frame, kind):
                    more = np.bincount(at, np.concatenate([p[1] for p in news]), len(lone))
                values = guests = (lone + more.astype(np.int64)).astype(np.int64)
                size = {}
                if kind == "word":
                    tables = seat(guests, np.full(len(guests), pull), np.random.default_rng([sweep, home, 1]))
                    values = guests * 4 - (tables * 4 * DISCOUNT).astype(np.int64)
                    size = {"guests": guests.sum(), "tables": tables.sum()}
                ends = np.cumsum([n for _, n in senders])
                for (sender, n), end in zip(senders, ends, strict=True):
                    mine = at[end - n : end]
                    sent.append(_message(sender, home, kind, _small(values[mine]), _small(customers[mine]) if last else None, **size))
                    size = {}
        return sent

    return work


def _word_chance(quarters: np.ndarray, parent: tuple[float, float], base: float) -> np.ndarray:
    held, rest = parent
    return quarters / 4 / held + rest / held * base


def _seat_all(side: int, sweep: int, parent: tuple[float, float], base: float) -> Callable[[int, pd.DataFrame], list[tuple]]:
    """Seat the customers of the pairs anew and tell the keepers how many tables they take."""

    def work(home: int, frame: pd.DataFrame) -> list[tuple]:
        [(_, c, w, n, cuts)] = _received(frame, "busy")
        tables, quarters = (_joined([p[1] for p in _received(frame, kind)]) for kind in ("context", "word"))
        pull = (STRENGTH + DISCOUNT * tables)[c] * _word_chance(quarters, parent, base)[w]
        taken = seat(n.astype(np.int64), pull, np.random.default_rng([sweep, home, 0])).astype(np.int64)
        sent = [_message(home, home, "seated", _small(taken))]
        for kind, of in (("context", c), ("word", w)):
            cut = cuts[kind]
            more = np.bincount(of, taken, cut[-1]).astype(np.int64)
            for keeper, a, b in zip(_keepers(home, side)[kind], cut, cut[1:], strict=False):
                sent.append(_message(keeper, home, kind, _small(more[a:b])))
        return sent

    return work


def _score(parents: list[tuple[float, float]], total: int, vocabulary: int) -> Callable[[int, pd.DataFrame], list[tuple]]:
    """Score the tokens of each text at this home, by the mean probability of the kept sweeps."""
    base = 1 / (vocabulary + 1)

    def work(home: int, frame: pd.DataFrame) -> list[tuple]:
        sent = [_message(part, home, "texts", *data) for part, *data in _received(frame, "texts")]
        parts = _received(frame, "pairs")
        _, _, c, w, n, pair = _merged(parts)
        mean, left = np.minimum(n, 1).astype(float), 0.0
        mean[n > 1] = sum(_received(frame, f"seated {k}")[0][1].astype(float) for k in range(len(parents))) / len(parents)
        for k, parent in enumerate(parents):
            contexts, words = (_received(frame, f"{kind} {k}") for kind in ("context", "word"))
            tables, quarters = (_joined([p[1] for p in x]) for x in (contexts, words))
            left = left + (STRENGTH + DISCOUNT * tables)[c] * _word_chance(quarters, parent, base)[w]
        customers, known = (_joined([p[2] for p in x]).astype(np.int64) for x in (contexts, words))
        score = np.log10((n - DISCOUNT * mean + left / len(parents)) / (STRENGTH + customers[c]))
        plain = np.log10((known[w] + 1) / (total + vocabulary + 1))
        start = 0
        for part, context, _, _, times, doc in parts:
            of = np.repeat(pair[start : start + len(context)], times)
            start += len(context)
            docs, doc = np.unique(doc, return_inverse=True)
            sums = [np.bincount(doc, x[of]) for x in (score, plain)]
            sent.append(_message(part, home, "sums", docs, *sums, _small(np.bincount(doc, known[w][of] > 0).astype(np.int64))))
        return sent

    return work


def score_texts(docs: DataFrame) -> DataFrame:
    """Score (doc_id, held_out, text) rows by a model of those that aren't held out.

    Null and empty texts are their end alone.  Repeated rows are scored each.  Without
    training texts all words are unknown.  The documents are read twice, in any order.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    side = max(LEAST_SIDE, math.ceil(math.sqrt(size / HOME_BYTES)))
    homes = side * side
    tables = PassingTables()
    counted = tables.write(_at_homes(_deal(docs, side, scoring=False), homes, _count(side)), "counted")
    busy = tables.write(counted.where("kind = 'busy'"), "busy")
    keepers = tables.write(_at_homes(counted.where("kind != 'busy'"), homes, _keep), "keepers")
    tables.remove(counted)
    total, vocabulary = (int(x or 0) for x in keepers.agg(F.sum("guests"), F.sum("tables")).first())
    base, root = 1 / (vocabulary + 1), float(vocabulary)
    parents: list[tuple[float, float]] = []  # of kept sweeps: customers of the parent with its strength, and what it leaves to the base
    kept: list[DataFrame] = []
    seated = answers = None
    for sweep in range(BURN_IN + SWEEPS + 1):
        told = keepers
        if sweep:
            work = _seat_all(side, sweep, parents[-1], base)
            seated = tables.write(_at_homes(busy.unionByName(answers), homes, work), "seated")
            tables.remove(answers)
            told = keepers.unionByName(seated.where("kind != 'seated'"))
        pull = (STRENGTH + DISCOUNT * root) * base
        answers = tables.write(_at_homes(told, homes, _total(sweep, pull, sweep == BURN_IN + SWEEPS)), "answers")
        customers, root = (x or 0.0 for x in answers.agg(F.sum("guests"), F.sum("tables")).first())
        parents.append((STRENGTH + customers, STRENGTH + DISCOUNT * root))
        if sweep > BURN_IN:
            news = answers.unionByName(seated.where("kind = 'seated'"))
            kept.append(tables.write(news.withColumn("kind", F.concat("kind", F.lit(f" {len(kept)}"))), "kept"))
        if sweep:
            tables.remove(seated)
    for table in (busy, keepers, answers):
        tables.remove(table)
    messages = _deal(docs, side, scoring=True)
    for news in kept:
        messages = messages.unionByName(news)
    sums = _at_homes(messages, homes, _score(parents[BURN_IN + 1 :], total, vocabulary))

    def gathered(frame: pd.DataFrame) -> pd.DataFrame:
        [(_, ids, out, count)] = _received(frame, "texts")
        found = np.zeros((3, len(count)))
        for _, docs_here, *values in _received(frame, "sums"):
            found[:, docs_here] += values
        return pd.DataFrame({
            "doc_id": pd.array(ids, "Int64"), "held_out": pd.array(out, "boolean"), "n_tokens": count, "n_known": found[2].astype(np.int64),
            "train_tokens": total, "base_score": found[1], "score": found[0],
        })

    return sums.groupBy("home").applyInPandas(
        gathered, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model of the documents outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs.select("doc_id", (id_remainder("doc_id", 7) == 2).alias("held_out"), "text"))
