"""A quality classifier: a generalised additive model with pairwise interactions.

Shallow trees are boosted in turn, one feature at a time and then one pair of features at
a time.  As each tree only sees binned values, all trees of a feature add up to one lookup
table, and a document's score is the sum of a few table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Labelled documents to learn from: those whose ids have the smallest hashes.
SAMPLE = 20_000

FEATURES = ("length", "upper", "digits", "stops", "symbols", "bars", "lines", "word_length", "repeats", "distinct")
_KINDS = np.full(256, 0, np.int64)
for _kind, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!#$%&*+/<=>@[\\]^_`{}~", b"|", b"\n", b" \t\r"), 1):
    _KINDS[list(_chars)] = _kind


def features(text: str | None) -> list[float]:
    """What ``FEATURES`` names, as shares of the text's bytes or words; all 0 for an empty text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    _, upper, digits, stops, symbols, bars, lines, spaces = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=8) / len(data)
    repeats = sum(map(eq, words, words[1:])) / len(words)
    # distinct words fall short of all words the more, the longer a text is
    distinct = np.log(len(set(words))) / np.log(len(words)) if len(words) > 1 else 1.0
    return [np.log(len(words)), upper, digits, stops, symbols, bars, lines, (1 - spaces - lines) * len(data) / len(words), repeats, distinct]


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Values for the bins of a regression tree that cuts ``depth`` times at the best bin edge."""
    total, mass = gradient.sum(), weight.sum()
    if depth and len(gradient) > 1:
        left, left_mass = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = left ** 2 / (left_mass + 1) + (total - left) ** 2 / (mass - left_mass + 1)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > total ** 2 / (mass + 1) + 1e-9:
            return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), total / (mass + 1))


@dataclass
class AdditiveModel:
    """Bin edges, one table per feature, and one per interacting pair of features."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, side="right") for e, v in zip(self.edges, values.T)], axis=1)

    def scores(self, values: np.ndarray) -> np.ndarray:
        bins = self.bins(values)
        total = self.base + sum(t[b] for t, b in zip(self.tables, bins.T))
        total = total + sum(t[bins[:, i], bins[:, j]] for (i, j), t in self.pairs.items())
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(values: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 100, rate: float = 0.2, interactions: int = 4) -> AdditiveModel:
    """Boost trees of depth two cyclically over the features, then over the best pairs.

    With no labels or only one kind every score is close to the smoothed share of label 1.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    columns = range(len(FEATURES))
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, bins + 1)[1:-1])) if len(v) else np.empty(0) for v in values.reshape(-1, len(FEATURES)).T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], {})
    if len(np.unique(labels)) < 2:
        return model
    binned, total = model.bins(values), np.full(len(labels), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for f in columns:
            gradient, weight = (np.bincount(binned[:, f], s, len(model.tables[f])) for s in slopes())
            step = rate * _tree(gradient, weight, 2)
            model.tables[f] += step
            total += step[binned[:, f]]

    def pair_tree(i: int, j: int) -> np.ndarray:
        """A tree that cuts both features once: four values over their grid of bins."""
        shape = len(model.tables[i]), len(model.tables[j])
        gradient, weight = (np.bincount(binned[:, i] * shape[1] + binned[:, j], s, shape[0] * shape[1]).reshape(shape) for s in slopes())
        g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
        quarters = [(x[1:-1, 1:-1], x[1:-1, -1:] - x[1:-1, 1:-1], x[-1:, 1:-1] - x[1:-1, 1:-1],
                     x[-1, -1] - x[1:-1, -1:] - x[-1:, 1:-1] + x[1:-1, 1:-1]) for x in (g, w)]
        gain = sum(a ** 2 / (b + 1) for a, b in zip(*quarters))
        if not gain.size:
            return np.zeros(shape)
        at = np.unravel_index(gain.argmax(), gain.shape)
        low, right, down, rest = (a[at] / (b[at] + 1) for a, b in zip(*quarters))
        rows, cols = np.arange(shape[0])[:, None] <= at[0], np.arange(shape[1]) <= at[1]
        return np.where(rows, np.where(cols, low, right), np.where(cols, down, rest))

    gradient, _ = slopes()
    gains = {(i, j): float((pair_tree(i, j)[binned[:, i], binned[:, j]] * gradient).sum()) for i, j in combinations(columns, 2)}
    for pair in sorted(gains, key=gains.get, reverse=True)[:interactions]:
        model.pairs[pair] = np.zeros((len(model.tables[pair[0]]), len(model.tables[pair[1]])))
    for _ in range(rounds // 4):
        for (i, j), table in model.pairs.items():
            step = rate * pair_tree(i, j)
            table += step
            total += step[binned[:, i], binned[:, j]]
    return model


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> AdditiveModel:
    """A model of ``labels`` (``id_col``, ``label_col`` 0 or 1), fitted on at most ``SAMPLE`` documents."""
    sample = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .where("id IS NOT NULL AND label IS NOT NULL").groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(SAMPLE))
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    rows = (known.select("label", _features(F.col("text")).alias("features"), F.xxhash64("id", "text").alias("order"))
            .orderBy("order").limit(SAMPLE).drop("order").toPandas())
    return fit(np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES)), rows["label"].to_numpy())


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _features(texts: pd.Series) -> pd.Series:
    return pd.Series([features(t) for t in texts])


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """The model's estimate, 0 to 1, that a text is labelled 1; null texts count as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(np.array([features(t) for t in texts], float).reshape(-1, len(FEATURES))))

    return score(text)
