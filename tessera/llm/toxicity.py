"""Toxicity scores from a sparse logistic regression over hashed word patterns.

A text's features are its words and their stems, pairs of neighbouring words and
pairs with one word between, hashed to ``1 << BITS`` numbers.  Weights are learned by
FTRL-proximal: every coordinate has its own learning rate, and the L1 penalty
keeps weights at exactly zero until a feature has shown enough evidence, so the
model is a few thousand numbers that travel with the scoring tasks.

The model is fitted on at most ``SAMPLE`` labelled documents, or as many as have
``SAMPLE_BYTES`` of features, chosen by a hash of their ids; scores cover every document and the whole of its text.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled import labelled_sample

BITS = 20
#: Labelled documents that the model is fitted on at most.
SAMPLE = 8000
EPOCHS = 2
#: Bytes of the sample's features, four for each, that are learned from at most.
SAMPLE_BYTES = 1 << 28
#: Letters at a word's start that stand for all its forms.
STEM = 4
_WORDS = re.compile(r"\w+")
_CHUNK = 1 << 16


def features(text: str | None) -> np.ndarray:
    """The hashed features of a text, with repeats; none for a null or a text without words."""
    words = _WORDS.findall((text or "").lower())
    codes = np.fromiter((zlib.crc32(w.encode()) for w in words), np.uint64, len(words))
    stems = np.fromiter((zlib.crc32(w[:STEM].encode()) for w in words), np.uint64, len(words))
    patterns = [stems, codes, codes[:-1] * np.uint64(0x9E3779B1) + codes[1:], codes[:-2] * np.uint64(0x85EBCA77) + codes[2:]]
    mixed = np.concatenate([p + np.uint64(i) for i, p in enumerate(patterns)]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass
class Model:
    """Non-zero weights by feature, in the order of features, and the intercept."""

    index: np.ndarray
    weight: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        full = np.zeros(1 << BITS, np.float32)
        full[self.index] = self.weight
        return full

    def score(self, text: str | None, table: np.ndarray) -> float:
        """The chance that a text is toxic; each feature counts once."""
        found = features(text)
        found = np.unique(found[table[found] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.bias + table[found].sum(dtype=np.float64), -30, 30))))


def train(
    rows: list[np.ndarray],
    labels: np.ndarray,
    rate: float = 1.0,
    smooth: float = 1.0,
    l1: float = 4.0,
    l2: float = 1.0,
    epochs: int = EPOCHS,
) -> Model:
    """Fit by FTRL-proximal over documents given as arrays of distinct features.

    The last coordinate, one past the features, is the intercept; it carries no
    penalty.  Without rows nothing speaks against any text, and all score 0.
    """
    size = 1 << BITS
    if not rows:
        return Model(np.empty(0, np.int32), np.empty(0, np.float32), -30.0)
    gradient, squares = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        z = gradient[at]
        penalty = np.where(at == size, 0.0, l1)
        step = (smooth + np.sqrt(squares[at])) / rate + l2
        return np.where(np.abs(z) <= penalty, 0.0, (np.sign(z) * penalty - z) / step)

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            at = np.append(rows[i], size)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            grown = squares[at] + error * error
            gradient[at] += error - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown
    final = weights(np.arange(size + 1))
    index = np.flatnonzero(final[:size])
    return Model(index.astype(np.int32), final[index].astype(np.float32), float(final[size]))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on documents (``doc_id, text``) whose ``toxic`` label in ``labels`` is not null."""

    @F.pandas_udf("binary")
    def distinct_features(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(features(t)).tobytes() for t in texts], dtype=object)

    rows = labelled_sample(docs, labels, "toxic", sample, distinct_features(F.col("text")), SAMPLE_BYTES)
    return train([np.frombuffer(r["value"], np.int32) for r in rows], np.array([r["label"] for r in rows]))


def toxicity_score(text: Column, model: Model) -> Column:
    """The chance, from 0 to 1, that a text is toxic; null and empty texts get the intercept's."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        table = model.table()
        return pd.Series([model.score(t, table) for t in texts], dtype="float64")

    return score(text)
