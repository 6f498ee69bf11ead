"""Toxicity classifier that does not react to which group a text mentions.

A logistic model over the distinct words of a text and their first letters, which
catch inflected and joined insults. Each training text that names an identity also
appears with that term swapped for another of its kind, and the square of the change
in score is part of the loss. So a term that merely occurs in many toxic examples
gains no weight of its own, and neutral mentions score low.

The model is fitted on at most ``max_rows`` labelled texts, chosen by a hash, with at
most ``max_features`` features, so it fits on the driver at any scale. Scoring reads
every text whole. Null and empty texts get the score of a text without known words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

_WORD = re.compile(r"[^\W\d_]+")
_PREFIXES = (4, 5, 6)
_CACHED_WORDS = 300_000

#: Terms of one kind; each is swapped for the next of its line.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"], ["gay", "straight"], ["black", "white", "asian"],
    ["muslim", "christian", "jewish", "hindu", "atheist"], ["muslims", "christians", "jews", "hindus", "atheists"],
    ["immigrants", "citizens"], ["disabled", "healthy"], ["old", "young"],
    ["frauen", "männer"], ["femmes", "hommes"], ["mujeres", "hombres"],
]


def features_of(word: str) -> list[int]:
    """Ids of a word and of its beginnings."""
    return [zlib.crc32(f"{n}{word[:n]}".encode()) for n in _PREFIXES if len(word) > n] + [zlib.crc32(word.encode())]


def _features(words: set[str]) -> bytes:
    """Sorted distinct features, four bytes each."""
    return np.array(sorted({f for word in words for f in features_of(word)}), dtype=np.uint32).tobytes()


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature id; features without a weight do not count."""
    bias: float
    weights: dict[int, float]

    def score(self, texts: list[str]) -> np.ndarray:
        known: dict[str, tuple[int, ...]] = {}
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            words = {*_WORD.findall(text.lower())}
            if len(known) > _CACHED_WORDS:
                known.clear()
            for word in words.difference(known):
                known[word] = tuple(f for f in features_of(word) if f in self.weights)
            found = set().union(*[known[w] for w in words])
            out[i] = self.bias + sum(self.weights[f] for f in sorted(found))
        return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def _examples(labelled: DataFrame, text: str, label: str, terms: list[list[str]]) -> pd.DataFrame:
    """Features of each text, and of its swapped form where it names an identity."""
    swap = {term: line[(i + 1) % len(line)] for line in terms for i, term in enumerate(line)}

    @pandas_udf("own binary, swapped binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            words = [{*_WORD.findall((t or "").lower())} for t in texts]
            yield pd.DataFrame({
                "own": [_features(w) for w in words],
                "swapped": [_features({swap.get(x, x) for x in w}) if not w.isdisjoint(swap) else None for w in words]})

    return labelled.select(F.col(label).cast("double").alias("label"), run(F.col(text)).alias("x")).select("label", "x.*").toPandas()


class _Presence:
    """Which texts hold which of the chosen features."""

    def __init__(self, lists: list[np.ndarray], chosen: np.ndarray):
        held = [np.flatnonzero(np.isin(chosen, own, assume_unique=True)) for own in lists]
        self.rows = np.repeat(np.arange(len(lists)), [len(h) for h in held])
        self.columns = np.concatenate([*held, np.array([], dtype=np.int64)])
        self.shape = len(lists), len(chosen)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.shape[1])


def _choose(own: list[np.ndarray], labels: np.ndarray, most: int) -> np.ndarray:
    """The features whose share of toxic texts differs most from the rest's."""
    ids, all_ = np.unique(np.concatenate(own), return_counts=True)
    bad_ids, counts = np.unique(np.concatenate([x for x, y in zip(own, labels) if y]), return_counts=True)
    bad = np.zeros(len(ids))
    bad[np.searchsorted(ids, bad_ids)] = counts
    rate = labels.mean()
    surprise = np.abs(bad - all_ * rate) / np.sqrt(all_ * rate * (1 - rate) + 1)
    return np.sort(ids[np.argsort(-surprise, kind="stable")[:most]])


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", terms: list[list[str]] | None = None,
        max_features: int = 4096, swap_penalty: float = 4.0, sparsity: float = 1e-4, rounds: int = 600) -> ToxicityModel:
    """Fit on all rows of ``labelled``, which the caller keeps bounded.

    Minimises mean log loss + ``swap_penalty`` x mean squared change of the linear
    score under swaps + ``sparsity`` x sum of absolute weights, by accelerated
    proximal gradient. Without both labels, every text scores the share of toxic ones.
    """
    data = _examples(labelled, text, label, IDENTITY_TERMS if terms is None else terms)
    labels = data["label"].to_numpy(dtype=float)
    if len(labels) == 0 or labels.min() == labels.max():
        rate = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3))
        return ToxicityModel(float(np.log(rate / (1 - rate))), {})
    own = [np.frombuffer(x, dtype=np.uint32) for x in data["own"]]
    swaps = data["swapped"].notna().to_numpy()
    chosen = _choose(own, labels, max_features)
    x = _Presence(own, chosen)
    before = _Presence([f for f, s in zip(own, swaps) if s], chosen)
    after = _Presence([np.frombuffer(f, dtype=np.uint32) for f in data["swapped"][swaps]], chosen)

    n, m = len(labels), max(int(swaps.sum()), 1)
    change = lambda w: before.dot(w) - after.dot(w)
    probe = np.ones(len(chosen))
    for _ in range(20):  # the largest curvature, for the step size
        probe = probe / np.linalg.norm(probe)
        probe = x.back(x.dot(probe)) / (4 * n) + 2 * swap_penalty / m * (before.back(change(probe)) - after.back(change(probe)))
    step = 1 / (1.2 * np.linalg.norm(probe) + 0.5)
    w = ahead = np.zeros(len(chosen))
    bias = ahead_bias = float(np.log(labels.mean() / (1 - labels.mean())))
    momentum = 1.0
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x.dot(ahead) + ahead_bias, -500, 500))) - labels
        moved = change(ahead)
        gradient = x.back(error) / n + 2 * swap_penalty / m * (before.back(moved) - after.back(moved))
        new = ahead - step * gradient
        new = np.sign(new) * np.maximum(np.abs(new) - step * sparsity, 0)
        new_bias = ahead_bias - step * error.mean()
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, ahead_bias = new + (momentum - 1) / faster * (new - w), new_bias + (momentum - 1) / faster * (new_bias - bias)
        w, bias, momentum = new, new_bias, faster
    return ToxicityModel(float(bias), {int(f): float(v) for f, v in zip(chosen, w) if v})


def fit_on_sample(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                  label: str = "toxic", max_rows: int = 12_000, **options) -> ToxicityModel:
    """Fit on the texts of ``max_rows`` labelled ids at most; all, if fewer."""
    rows = (labels.filter(F.col(label).isNotNull() & F.col(id_column).isNotNull())
            .groupBy(id_column).agg(F.max(label).alias("_label"))
            .orderBy(F.xxhash64(id_column), id_column).limit(max_rows))
    sample = docs.select(id_column, F.col(text).alias("_text")).join(F.broadcast(rows), id_column).limit(2 * max_rows)
    return fit(sample, "_text", "_label", **options)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with the ``score`` of every text, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score([t or "" for t in texts]))

    return docs.withColumn("score", run(F.col(text)))
