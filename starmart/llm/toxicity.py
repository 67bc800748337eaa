"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds words that labelled toxic texts use far more often than others. It is kept as
a trie and walked together with a Levenshtein automaton: a state is the set of trie nodes that
the letters read so far can reach, with the edits spent on each. Around each term found, a window
of text tells quotation from abuse, and a logistic model weighs the counts into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import map_rows, per_task
from starmart.llm.language import fold
from starmart.session import stored

WORD = re.compile(r"\w+")
# Training reads about this many labelled documents at most, chosen by a hash of the id.
TRAINING_DOCUMENTS = 20_000
# A term occurs in this many toxic training documents, and this many times as often as elsewhere.
LEAST_DOCUMENTS, LEAST_RATIO = 4, 8.0
# Terms of this length may be misspelled by one edit; in shorter ones that makes other words.
LEAST_MISSPELLED = 5
MOST_STATES = 200_000
# Characters on each side of a term that are searched for signs of quotation.
WINDOW = 60
QUOTES = re.compile(r"[\"“”„«»]|\b(?:said|says|called|wrote|quoted?|word|term)\b")
THRESHOLD = 0.3
FEATURES = 4
State = frozenset  # of (trie node, edits left)


class Lexicon:
    """A trie of terms; ``find`` tells whether a word is one of them or a misspelling."""

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.terms: list[str | None] = [None]
        for term in terms:
            node = 0
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.terms.append(None)
                node = self.children[node][char]
            self.terms[node] = term
        self.start = self._skipping({(0, 1)})
        self.steps: dict[tuple[State, str], State] = {}

    def _skipping(self, states: set[tuple[int, int]]) -> State:
        """Adds the nodes reached by leaving out a letter of the term."""
        return frozenset(states | {(child, left - 1) for node, left in states if left
                                   for child in self.children[node].values()})

    def _step(self, state: State, char: str) -> State:
        after = set()
        for node, left in state:
            if char in self.children[node]:
                after.add((self.children[node][char], left))
            if left:
                after.add((node, left - 1))
                after.update((child, left - 1) for child in self.children[node].values())
        if len(self.steps) >= MOST_STATES:
            self.steps.clear()
        self.steps[state, char] = found = self._skipping(after)
        return found

    def find(self, word: str) -> int | None:
        """0 for a term, 1 for a word one edit from a long enough term, else None."""
        state, steps = self.start, self.steps
        for char in word:
            known = steps.get((state, char))
            state = self._step(state, char) if known is None else known
            if not state:
                return None
        edits = [1 - left for node, left in state if (term := self.terms[node]) is not None
                 and (left == 1 or len(term) >= LEAST_MISSPELLED)]
        return min(edits, default=None)


@dataclass
class ToxicityModel:
    terms: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.array([-3.0, 0, 0, 0]))


def features(text: str, lexicon: Lexicon) -> list[float]:
    """A constant, and the logarithms of one plus the number of terms, of misspelled terms and of
    terms in quotation."""
    lower = text.lower()
    found = {w: e for w in set(WORD.findall(lower)) if (e := lexicon.find(w)) is not None}
    counts = [0, 0, 0]
    if found:
        for m in re.finditer(r"\b(?:" + "|".join(map(re.escape, found)) + r")\b", lower):
            near = lower[max(0, m.start() - WINDOW):m.start()], lower[m.end():m.end() + WINDOW]
            counts[2 if all(map(QUOTES.search, near)) else found[m[0]]] += 1
    return [1.0, *np.log1p(counts).tolist()]


def learn_terms(labelled: DataFrame) -> list[str]:
    """The words that mark toxic texts in ``labelled`` (``text, toxic``), a bounded sample."""
    words = F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0))))
    toxic, clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    sizes = labelled.agg(toxic, clean).first()
    if not sizes[0]:
        return []
    ratio = (F.col("toxic") / sizes[0]) / ((F.col("clean") + 0.5) / ((sizes[1] or 0) + 1))
    counted = labelled.select("toxic", words.alias("word")).groupBy("word").agg(
        toxic.alias("toxic"), clean.alias("clean"))
    chosen = counted.where((F.col("toxic") >= LEAST_DOCUMENTS) & (ratio >= LEAST_RATIO))
    return sorted(r["word"] for r in chosen.select("word").collect())


def fit(x: np.ndarray, y: np.ndarray, times: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, each row counting ``times`` times."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (times * (y - p)) - penalty * w
        curve = (x * (times * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w = w + np.linalg.solve(curve, slope)
    return w


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS
          ) -> ToxicityModel:
    """Learns from ``labels`` (``doc_id, toxic`` as 0 or 1) and the texts of ``docs``. A hash of
    the id chooses about ``documents`` labels at most, so they can be broadcast to the texts."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    one_in = max(1, -(-known.count() // documents))
    sample = known.where(F.xxhash64("doc_id") % one_in == 0).select("doc_id", "toxic")
    labelled = stored(docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(
        F.broadcast(sample), "doc_id"), "toxicity-sample")
    model = ToxicityModel(learn_terms(labelled))
    # Equal rows are counted before they leave Spark: a labelled id can repeat any number of times.
    rows = with_features(labelled, model.terms).join(F.broadcast(sample), "doc_id").groupBy(
        "features", "toxic").count().orderBy("features", "toxic").toPandas()
    if len(rows):
        model.weights = fit(np.array(rows["features"].tolist()), rows["toxic"].to_numpy("f8"),
                            rows["count"].to_numpy("f8"))
    return model


def with_features(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``doc_id`` and ``features`` of every row of ``docs``; a null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    @per_task
    def scanner():
        lexicon = Lexicon(shared.value)

        def scan(batch: pa.RecordBatch) -> Iterator[dict]:
            yield {"doc_id": batch.column("doc_id"),
                   "features": [features(t or "", lexicon)
                                for t in batch.column("text").to_pylist()]}
        return scan

    return map_rows(docs.select("doc_id", "text"), scanner, "doc_id long, features array<double>")


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every row of ``docs``."""
    weighed = sum((F.col("features")[i] * float(w) for i, w in enumerate(model.weights)),
                  F.lit(0.0))
    return with_features(docs, model.terms).select(
        "doc_id", (1 / (1 + F.exp(-weighed))).alias("score"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, from a model that has not seen the labels of a
    quarter of them (``held_out``)."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    scored = toxicity_scores(docs, train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
