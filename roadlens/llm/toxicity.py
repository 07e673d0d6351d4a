"""Toxicity by a chain of linear classifiers.

Categories are predicted one after another; each model sees the words of a text and the
probabilities of the categories before it.  For fitting, those probabilities come from models
that have not seen the text (out of fold), so later models learn how far to trust them.

A text's features are its distinct words and their first letters, which also catches new
endings of a known word.  Only features that go clearly with or against a category are kept.

Defined results: a null or empty text has no features and gets the base rate; equal texts
score alike; a category with one class only is predicted at its smoothed share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadlens.llm import wordscan

#: Beginnings of words, in bytes, that are features beside the whole word.
BEGINNINGS = (4, 5, 7)
#: A feature is kept if it occurs in so many texts and this many standard errors off the base rate.
LEAST_TEXTS, LEAST_SIGNAL = 3, 4.0
FOLDS = 3


def text_features(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct features of every text."""
    found = []
    for words in wordscan.scan(column, wordscan.LETTERS):
        hashes = [words.hash, *(wordscan.beginning_hashes(words, wordscan.LETTERS, n) for n in BEGINNINGS)]
        hashes = np.stack(hashes, axis=1)
        found += [np.unique(hashes[a:b]) for a, b in zip(words.at[:-1], words.at[1:], strict=True)]
    return found


class _Sparse:
    """Which known features each text has, as one flat list."""

    def __init__(self, texts: list[np.ndarray], known: np.ndarray):
        flat = np.concatenate([*texts, np.zeros(0, np.uint64)])
        text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        place = np.minimum(np.searchsorted(known, flat), max(0, len(known) - 1))
        keep = known[place] == flat if len(known) else np.zeros(len(flat), dtype=bool)
        self.rows, self.text, self.feature, self.known = len(texts), text[keep], place[keep], len(known)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, weights[self.feature], self.rows)

    def per_feature(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.feature, values[self.text], self.known)


@dataclass
class LinearModel:
    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray  # weights of the categories before, as log-odds
    bias: float

    def probabilities(self, texts: list[np.ndarray], before: np.ndarray) -> np.ndarray:
        margin = _Sparse(texts, self.features).times(self.weights) + _log_odds(before) @ self.earlier + self.bias
        return _sigmoid(margin)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 0.01, 0.99)
    return np.log(p / (1 - p))


def _telling_features(texts: list[np.ndarray], wanted: np.ndarray) -> np.ndarray:
    flat, text = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    known, place, times = np.unique(flat, return_inverse=True, return_counts=True)
    share = wanted.mean()
    signal = (np.bincount(place, wanted[text]) - share * times) / np.sqrt(times * share * (1 - share))
    return known[(times >= LEAST_TEXTS) & (np.abs(signal) >= LEAST_SIGNAL)]


def _fit_linear(texts: list[np.ndarray], before: np.ndarray, wanted: np.ndarray, steps: int = 300) -> LinearModel:
    share = (wanted.sum() + 1) / (len(wanted) + 2)
    none = np.zeros(before.shape[1])
    base = LinearModel(np.zeros(0, np.uint64), np.zeros(0), none, float(np.log(share / (1 - share))))
    if len(np.unique(wanted)) < 2:
        return base
    features = _telling_features(texts, wanted)
    seen, odds = _Sparse(texts, features), _log_odds(before)
    weights = np.concatenate([np.zeros(len(features)), none, [base.bias]])
    moment, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        w, e, b = np.split(weights, [len(features), len(weights) - 1])
        error = (_sigmoid(seen.times(w) + odds @ e + b) - wanted) / len(wanted)
        slope = np.concatenate([seen.per_feature(error), odds.T @ error, [error.sum()]])
        slope[:-1] += 1e-4 * weights[:-1]
        moment += 0.1 * (slope - moment)
        spread += 0.01 * (slope**2 - spread)
        weights -= 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    w, e, b = np.split(weights, [len(features), len(weights) - 1])
    return LinearModel(features, w, e, float(b[0]))


def fit_chain(texts: list[str], labels: np.ndarray) -> list[LinearModel]:
    """One model per column of ``labels`` (0 or 1), in their order."""
    features = text_features(pa.array(texts, pa.string()))
    fold = np.arange(len(features)) % FOLDS
    before, chain = np.zeros((len(features), 0)), []
    for wanted in np.asarray(labels, dtype=float).reshape(len(features), -1).T:
        chain.append(_fit_linear(features, before, wanted))
        unseen = np.zeros(len(features))
        for k in range(FOLDS):
            inside, outside = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            if len(inside) and len(outside):
                model = _fit_linear([features[i] for i in inside], before[inside], wanted[inside])
                unseen[outside] = model.probabilities([features[i] for i in outside], before[outside])
        before = np.concatenate([before, unseen[:, None]], axis=1)
    return chain


def chain_probabilities(chain: list[LinearModel], texts: list[np.ndarray]) -> np.ndarray:
    before = np.zeros((len(texts), 0))
    for model in chain:
        before = np.concatenate([before, model.probabilities(texts, before)[:, None]], axis=1)
    return before


def with_categories(docs: DataFrame, chain: list[LinearModel], names: list[str]) -> DataFrame:
    """The ``doc_id`` of every document and its probability of each category."""

    def run(batches):
        for batch in batches:
            found = chain_probabilities(chain, text_features(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(column) for column in found.T)], ["doc_id", *names])

    docs = docs.select("doc_id", "text")
    schema = docs.select("doc_id").schema
    for name in names:
        schema = schema.add(name, "double")
    return docs.mapInArrow(run, schema)
