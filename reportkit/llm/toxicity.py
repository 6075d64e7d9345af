"""Toxicity scores from weak supervision.

Voters are words, and beginnings of words, that labelled toxic texts use far more
often than others. No single one is reliable. A generative label model treats the
true label as hidden: expectation maximisation estimates how often each voter, and the
given label itself, speaks up on toxic and on clean texts, and voters that move
together beyond what the label explains share their weight. Its posterior labels train
a linear classifier on whether, and how densely, each voter's words occur. Only the
classifier scores texts.

All of this is fitted on about ``SAMPLE`` labelled documents, picked by a hash of
their id; every document is scored on its whole text.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.storage import table

SAMPLE = 6000
VOTERS = 300
LEAST_LIFT = 5.0
BEGINNINGS = (4, 5, 6, 7)
DENSE = 40  # one such word in so many is as telling as more of them
TOXIC_FROM = 0.3
RIDGE = 0.05
NEWTON_STEPS = 25
CACHED_WORDS = 200_000
WORD = re.compile(r"\w+")


def units(word: str) -> list[str]:
    """The word and its beginnings, which end in ``*``."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def find_voters(words: list[list[str]], toxic: np.ndarray) -> list[str]:
    """Units of at least ``LEAST_LIFT`` times the document frequency in toxic texts, strongest first."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for found, label in zip(words, toxic, strict=True):
        counts[label].update({u for w in set(found) for u in units(w)})
    n_toxic, n_clean = max(1, int(toxic.sum())), max(1, int((1 - toxic).sum()))
    least = max(3, n_toxic // 150)
    strength = {}
    for unit, n in counts[1].items():
        often, seldom = n / n_toxic, (counts[0][unit] + 0.5) / n_clean
        if n >= least and often > LEAST_LIFT * seldom:
            strength[unit] = n * np.log(often / seldom)
    return sorted(strength, key=lambda u: (-strength[u], u))[:VOTERS]


def posterior_labels(votes: np.ndarray, rounds: int = 25) -> np.ndarray:
    """The chance that each row is toxic, from 0/1 votes whose first column is the given label."""
    chance = np.clip(votes[:, 0].astype(float), 0.02, 0.98)
    for _ in range(rounds):
        speaks = [(side @ votes + 0.5) / (side.sum() + 1) for side in (chance, 1 - chance)]
        rest = votes - np.outer(chance, speaks[0]) - np.outer(1 - chance, speaks[1])
        scale = np.sqrt((rest * rest).mean(axis=0)) + 1e-9
        together = np.maximum(0, rest.T @ rest / len(rest) / np.outer(scale, scale) - 0.1)
        share = 1 / together.sum(axis=1).clip(min=1)
        yes, no = np.log(speaks[0] / speaks[1]), np.log((1 - speaks[0]) / (1 - speaks[1]))
        prior = np.log((chance.sum() + 0.5) / ((1 - chance).sum() + 0.5))
        chance = sigmoid(prior + votes @ (share * yes) + (1 - votes) @ (share * no))
    return chance


@dataclass
class ToxicityModel:
    """Weights by voter (presence, then density) and a bias."""

    voters: dict[str, int]
    weights: np.ndarray
    bias: float
    _cache: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def _hits(self, words: list[str]) -> dict[int, int]:
        if len(self._cache) > CACHED_WORDS:
            self._cache.clear()
        known, hits = self._cache, {}
        for word in words:
            found = known.get(word)
            if found is None:
                found = known[word] = tuple(self.voters[u] for u in units(word) if u in self.voters)
            for k in found:
                hits[k] = hits.get(k, 0) + 1
        return hits

    def _features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Places and values of what is not zero."""
        hits = self._hits(words)
        at = np.fromiter(hits, dtype=int, count=len(hits))
        dense = np.minimum(1, DENSE * np.fromiter(hits.values(), dtype=float, count=len(hits)) / max(1, len(words)))
        return np.concatenate([at, at + len(self.voters)]), np.concatenate([np.ones(len(at)), dense])

    @classmethod
    def fit(cls, texts: list[str], toxic: list[int]) -> ToxicityModel:
        """Without a labelled row of either kind, the score is the smoothed share of toxic rows."""
        # Equal words are kept once.
        words, label = [list(map(sys.intern, WORD.findall(t.lower()))) for t in texts], np.array(toxic, dtype=int)
        voters = find_voters(words, label) if 0 < label.sum() < len(label) else []
        model = cls({u: k for k, u in enumerate(voters)}, np.zeros(2 * len(voters)), 0.0)
        inputs = np.zeros((len(texts), 2 * len(voters)))
        for k, found in enumerate(words):
            at, value = model._features(found)
            inputs[k, at] = value
        target = posterior_labels(np.column_stack([label, inputs[:, : len(voters)]])) if voters else label
        inputs = np.column_stack([inputs, np.ones(len(texts))])
        weights = np.append(model.weights, np.log((target.sum() + 0.5) / ((1 - target).sum() + 0.5)))
        ridge = np.append(np.full(len(model.weights), RIDGE), 1e-6)
        for _ in range(NEWTON_STEPS if voters else 0):
            chance = sigmoid(inputs @ weights)
            slope = inputs.T @ (chance - target) + ridge * weights
            bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.diag(ridge)
            step = np.linalg.solve(bend, slope)
            weights = weights - step * min(1.0, 2 / np.abs(step).max())  # a bounded step can't overshoot far
        model.weights, model.bias = weights[:-1], float(weights[-1])
        model.forget()
        return model

    def forget(self) -> None:
        """Free the words met so far; a worker keeps its models beyond the stage that uses them."""
        self._cache.clear()

    def score(self, text: str | None) -> float:
        at, value = self._features(WORD.findall((text or "").lower()))
        return float(sigmoid(self.bias + self.weights[at] @ value))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on about ``sample`` rows of ``labels`` (``doc_id``, ``toxic``); of labels that differ the higher holds."""
    given = labels.where("toxic is not null and doc_id is not null")
    share = min(1.0, sample / max(1, given.count()))
    picked = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 30)) < int(share * (1 << 30))
    rows = docs.where(picked & F.col("text").isNotNull()).select("doc_id", "text").join(
        given.where(picked).groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id").select("text", "toxic").collect()
    return ToxicityModel.fit([r["text"] for r in rows], [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), from ``text`` alone; a null text scores as an empty one.

    A column of that name is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "score"])
        shared.value.forget()

    return docs.mapInArrow(score, docs.select("*", F.lit(0.0).alias("score")).schema)


def without_toxic_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below ``TOXIC_FROM``, with their columns; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (shared.value.score(t.as_py()) for t in batch.column("text"))
            yield batch.filter(pa.array([s < TOXIC_FROM for s in scores], pa.bool_()))
        shared.value.forget()

    return docs.mapInArrow(clean, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of a quarter of them are held out of the fit."""
    docs, held_out = table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs.where(~held_out), table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
