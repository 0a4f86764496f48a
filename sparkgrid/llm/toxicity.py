"""Score toxicity by clauses, with a weighted grammar of insults and threats.

Words become symbols: insult, harm, target, denial or speech verb.  A chain of composed
transducers rewrites the symbols of a clause, so that an insult near a target is an attack,
and one after a denial or a speech verb counts as denied or quoted.  Insulting word stems
and the weight of each kind of clause are learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgrid.llm.features import id_remainder, labelled_sample
from sparkgrid.sources.tables import read_table

#: The most labelled documents that are learned from.
SAMPLE = 16_000
#: Weight of the insults known without labels, and how much likelier in toxic texts a learned stem is.
KNOWN_WEIGHT, LEAST_RATIO = 4.0, 20.0
WORDS = {
    "insult": "idiot moron stupid loser scum trash pathetic worthless disgusting clown imbecile idiota basura "
    "estúpido abschaum dummkopf arschloch connard imbécile ordure",
    "harm": "kill hurt beat stab shoot burn destroy töten umbringen schlagen tuer frapper matar golpear",
    "target": "you your yourself u du dich dir ihr euch tu toi te vous tú ti usted ustedes",
    "denial": "not never no isn't aren't don't won't nicht kein keine nie pas jamais nunca jamás",
    "speech": "said says wrote claims called quoted sagte schrieb nannte dit écrit dijo escribió llamó",
}
KINDS = ("insult", "attack", "threat", "denied", "quoted")
_CLAUSE_END = re.compile(r"[.,;:!?]$")
_CORE = re.compile(r"^\W+|\W+$")


class Scope:
    """A transducer that rewrites the symbols which follow an opening one within ``reach`` words.

    Its state is the number of words still in reach.
    """

    def __init__(self, opener: str, reach: int, changes: dict[str, str]):
        self.opener, self.reach, self.changes = opener, reach, changes

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        written = self.changes.get(symbol, symbol) if state else symbol
        return (self.reach if symbol == self.opener else max(0, state - 1)), written


class Composed:
    """Transducers in a row, each reading what the one before writes; arcs are built when first used."""

    def __init__(self, *machines: Scope):
        self.machines, self.arcs = machines, {}

    def run(self, symbols: Iterable[str]) -> Iterator[str]:
        state = (0,) * len(self.machines)
        for symbol in symbols:
            if (state, symbol) not in self.arcs:
                after, written = [], symbol
                for machine, s in zip(self.machines, state, strict=True):
                    s, written = machine.step(s, written)
                    after.append(s)
                self.arcs[state, symbol] = tuple(after), written
            state, written = self.arcs[state, symbol]
            yield written


GRAMMAR = Composed(
    Scope("target", 4, {"insult": "attack"}),
    Scope("harm", 3, {"target": "threat"}),
    Scope("denial", 3, {"insult": "denied", "attack": "denied", "threat": "denied"}),
    Scope("speech", 8, {"insult": "quoted", "attack": "quoted", "threat": "quoted"}),
)


def stems(word: str) -> list[str]:
    """A word, marked as whole, and its beginnings of four to eight letters."""
    return [word + "$", *(word[:n] for n in range(4, min(len(word), 8) + 1))]


def core(word: str) -> str:
    return word if word.isalpha() else _CORE.sub("", word)


@dataclass
class Lexicon:
    """Symbol and weight of a word; those of words met before are kept, up to a million."""

    weights: dict[str, float] = field(default_factory=dict)
    met: dict[str, tuple[str, float]] = field(default_factory=dict)

    def __post_init__(self):
        self.symbols = {w: kind for kind, words in WORDS.items() for w in words.split()}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"met": {}}

    def look_up(self, raw: str) -> tuple[str, float]:
        if raw not in self.met:
            if len(self.met) > 1_000_000:
                self.met.clear()
            word = core(raw)
            symbol = self.symbols.get(word, "")
            weight = max([KNOWN_WEIGHT * (symbol == "insult"), *(self.weights.get(s, 0.0) for s in stems(word))])
            self.met[raw] = ("insult" if weight else symbol), weight
        return self.met[raw]


def clause_scores(text: str, lexicon: Lexicon) -> list[float]:
    """For each of ``KINDS`` the highest and the summed weight in a text's clauses."""
    words = text.lower().split()
    look = lexicon.look_up
    found = [look(w) for w in words]
    top, total = dict.fromkeys(KINDS, 0.0), dict.fromkeys(KINDS, 0.0)
    done = 0
    for i, (symbol, _) in enumerate(found):
        if i < done or symbol not in ("insult", "harm"):
            continue
        start = i  # only clauses with an insult or a threat are read as a whole
        while start > done and not _CLAUSE_END.search(words[start - 1]):
            start -= 1
        done = i + 1
        while done < len(words) and not _CLAUSE_END.search(words[done - 1]):
            done += 1
        clause = found[start:done]
        for kind, (_, weight) in zip(GRAMMAR.run(s for s, _ in clause), clause, strict=True):
            if kind in total:
                weight = weight or KNOWN_WEIGHT
                top[kind], total[kind] = max(top[kind], weight), total[kind] + weight
    return [*top.values(), *(np.log1p(x) for x in total.values()), float(np.log1p(len(words)))]


@dataclass
class ToxicityModel:
    """A lexicon and the weights of the clause scores, with their bias first."""

    lexicon: Lexicon
    weights: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[0] + rows @ self.weights[1:])))


#: Weights without labels: a plain insult or threat is enough, a denied or quoted one isn't.
PRIOR = np.array([-4.0, 1.5, 2.0, 2.0, 0.3, 0.3, 0, 0, 0, 0, 0, 0])


def fit_weights(rows: np.ndarray, labels: np.ndarray, pull: float = 1.0, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method, pulled towards ``PRIOR``."""
    inputs, weights = np.column_stack([np.ones(len(rows)), rows]), PRIOR.copy()
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (labels - chance) - pull * (weights - PRIOR)
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + pull * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 3.0 / (np.abs(step).max() + 1e-9))
    return weights


def _copy_mark(words: list[str]) -> int:
    """Alike for most copies of a text: the least hash of its runs of three words."""
    return min((crc32(" ".join(x).encode()) for x in zip(words, words[1:], words[2:], strict=False)), default=0)


def fit_documents(docs: DataFrame, labels: DataFrame, fold: Column, most: int = SAMPLE) -> ToxicityModel:
    """Learn from at most ``most`` labelled documents of the fold.

    Stems are counted on the executors, and copies of a text count once.
    """
    sample = labelled_sample(docs, labels, "toxic", fold, most).select("label", "text").persist(StorageLevel.DISK_ONLY)

    def hits(wanted: set[str] | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [(t or "").lower().split() for t in batch.column(1).to_pylist()]
                found = [{s for w in {core(w) for w in t} if w for s in stems(w)} for t in texts]
                found = [list(f & wanted if wanted is not None else f) for f in found]
                columns = [batch.column(0), pa.array(map(_copy_mark, texts), pa.int64()), pa.array(found, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, ["label", "copy", "stems"])

        return run

    kind = "label int, copy long, stems array<string>"
    toxic = sample.where("label = 1").mapInArrow(hits(None), kind)
    totals = defaultdict(int, {r[0]: r[1] for r in sample.groupBy("label").count().collect()})
    least = max(3, totals[1] // 200)
    single = toxic.select(F.explode("stems").alias("stem"), "copy").distinct()
    often = {r[0] for r in single.groupBy("stem").count().where(F.col("count") >= least).select("stem").collect()}
    counted = sample.mapInArrow(hits(often), kind).select("label", "copy", F.explode("stems").alias("stem")).distinct()
    counts = defaultdict(lambda: [0, 0])
    for stem, label, n in counted.groupBy("stem", "label").count().collect():
        counts[stem][label] = n
    ratio = {s: ((t + 0.1) / (totals[1] + 1)) / ((c + 0.5) / (totals[0] + 1)) for s, (c, t) in counts.items()}
    lexicon = Lexicon({s: float(np.log(r)) for s, r in ratio.items() if r >= LEAST_RATIO})
    found = _clause_rows(sample, lexicon).toPandas()
    sample.unpersist()
    rows = np.stack(found["scores"]) if len(found) else np.zeros((0, len(PRIOR) - 1))
    return ToxicityModel(lexicon, fit_weights(rows, found["label"].to_numpy(float)))


def _clause_rows(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The columns of ``docs`` other than ``text``, and the clause scores."""
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                rows = [clause_scores(t or "", lexicon) for t in part.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array(rows, pa.list_(pa.float64()))], [*others, "scores"]
                )

    head = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*others).schema)
    return docs.select("text", *others).mapInArrow(run, head + "scores array<double>")


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The columns of ``docs`` other than ``text``, and ``score``.

    Null and empty texts score as texts without insults.  Repeated rows all stay.
    """
    bias, *weights = (float(w) for w in model.weights)
    odds = F.lit(bias)
    for k, weight in enumerate(weights):
        odds += F.col("scores")[k] * weight
    scored = _clause_rows(docs, model.lexicon)
    return scored.select(*(c for c in scored.columns if c != "scores"), (1 / (1 + F.exp(-odds))).alias("score"))


def in_training(key: str = "doc_id") -> Column:
    return id_remainder(key, 4) != 2


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; the fold that the model didn't see is marked as held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_documents(docs, read_table(spark, tables_dir, "labels"), in_training())
    return score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", (~in_training()).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
