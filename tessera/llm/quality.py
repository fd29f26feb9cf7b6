"""Text quality scores from a generalised additive model with pairwise interactions.

A text is described by a few measures of its characters, words and lines.  Each
measure is cut into bins, and the model is a table of one number per bin, plus
tables over the bins of two measures for the pairs that explain most of what the
single tables leave.  The tables are learned by cyclic boosting: in every round
each measure in turn gets a shallow tree on its own bins, fitted to the present
residuals and added to its table at a small rate.  A score is a sum of table
entries, looked up for a whole batch at once.

The model is fitted on at most ``SAMPLE`` labelled documents; scores cover every
document and the whole of its text.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled import labelled_sample

#: Labelled documents that the model is fitted on at most.
SAMPLE = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 8
ROUNDS = 150
RATE = 0.1
MEASURES = (
    "words",
    "letters per word",
    "capitals",
    "digits",
    "full stops and commas",
    "other signs",
    "beyond ASCII",
    "distinct words",
    "distinct lines",
    "words per line",
    "most common word",
    "commonest sign",
)
_LETTERS = np.r_[65:91, 97:123]
_SIGNS = np.setdiff1d(np.r_[33:48, 58:65, 91:97, 123:127], [44, 46])


def measures(text: str | None) -> list[float]:
    """The measures of a text, in the order of ``MEASURES``; all 0 for null and blank texts."""
    raw = (text or "").encode()
    words = raw.lower().split()
    if not words:
        return [0.0] * len(MEASURES)
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    letters, total = count[_LETTERS].sum() + count[128:].sum(), len(raw)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    _, repeats = np.unique(np.fromiter(map(hash, words), np.int64, len(words)), return_counts=True)
    return [
        float(len(words)),
        total / len(words),
        count[65:91].sum() / max(letters, 1),
        count[48:58].sum() / total,
        (count[44] + count[46]) / len(words),
        count[_SIGNS].sum() / total,
        count[128:].sum() / total,
        len(repeats) / len(words),
        len(set(lines)) / len(lines),
        len(words) / len(lines),
        repeats.max() / len(words),
        count[_SIGNS].max() / len(words),
    ]


@dataclass
class Model:
    """Bin edges and tables; a score is the logistic of the sum of a text's entries."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    bias: float
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, values: np.ndarray) -> np.ndarray:
        """The bin of each measure, one row per measure."""
        return np.array([np.searchsorted(e, v, "right") for e, v in zip(self.edges, values.T)], np.int64)

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(bins.shape[1], self.bias)
        for table, at in zip(self.tables, bins):
            total += table[at]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[_pair(bins, a, b)]
        return total

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(self.bins(values)), -30, 30)))


def _pair(bins: np.ndarray, a: int, b: int) -> np.ndarray:
    """One number for the coarse bins of two measures."""
    return bins[a] * PAIR_BINS // BINS * PAIR_BINS + bins[b] * PAIR_BINS // BINS


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2, least: float = 1.0) -> np.ndarray:
    """Leaf values per bin of a regression tree on ordered bins."""
    total, mass = gradient.sum(), weight.sum()
    if depth and len(gradient) > 1:
        left, under = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = left**2 / (under + least) + (total - left) ** 2 / (mass - under + least)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > total**2 / (mass + least) + 1e-9:
            halves = (slice(None, cut), slice(cut, None))
            return np.concatenate([_tree(gradient[h], weight[h], depth - 1, least) for h in halves])
    return np.full(len(gradient), total / (mass + least))


def train(values: np.ndarray, labels: np.ndarray) -> Model:
    """Fit tables to measures (one row per text) and labels 0 or 1.

    Without rows nothing speaks against any text, and all score 1.
    """
    if not len(labels):
        return Model([np.empty(0)] * len(MEASURES), [np.zeros(1)] * len(MEASURES), 30.0)
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) for v in values.T]
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model = Model(edges, [np.zeros(BINS) for _ in edges], float(np.log(share / (1 - share))))
    bins = model.bins(values)
    margin = model.margin(bins)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for table, at in zip(model.tables, bins):
            gradient, weight = (np.bincount(at, x, BINS) for x in residuals())
            step = RATE * _tree(gradient, weight)
            table += step
            margin += step[at]

    gradient, weight = residuals()
    gains = {}
    for a, b in combinations(range(len(edges)), 2):
        at = _pair(bins, a, b)
        gains[a, b] = (np.bincount(at, gradient) ** 2 / (np.bincount(at, weight) + 1)).sum()
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pair_tables = [np.zeros(PAIR_BINS**2) for _ in model.pairs]
    for _ in range(ROUNDS // 3):
        for (a, b), table in zip(model.pairs, model.pair_tables):
            at = _pair(bins, a, b)
            gradient, weight = (np.bincount(at, x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in residuals())
            rows = np.array([_tree(g, w, depth=1) for g, w in zip(gradient, weight)]).ravel()
            table += RATE * rows
            margin += RATE * rows[at]
    return model


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on documents (``doc_id, text``) whose ``quality`` label in ``labels`` is not null."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([measures(t) for t in texts], dtype=object)

    rows = labelled_sample(docs, labels, "quality", sample, measured(F.col("text")))
    values = np.array([r["value"] for r in rows], np.float64).reshape(-1, len(MEASURES))
    return train(values, np.array([r["label"] for r in rows]))


def quality_score(text: Column, model: Model) -> Column:
    """The chance, from 0 to 1, that a text is of good quality; null and empty texts get one too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        values = np.array([measures(t) for t in texts], np.float64).reshape(-1, len(MEASURES))
        return pd.Series(model.score(values), dtype="float64")

    return score(text)
