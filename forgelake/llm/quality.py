"""Document quality by histogram gradient-boosted trees over text statistics.

Trees are trained on a bounded sample of labelled documents.  Every tree has
the same depth and lies flat in arrays, so numpy walks all rows of a batch down
a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

# Most labelled documents that a model learns from.
TRAINING_DOCUMENTS = 20_000

_LETTERS = np.array([*range(65, 91), *range(97, 123), *range(128, 256)])
_MARKS = np.array([ord(c) for c in ".,;:'\"()-?"])
_SYMBOLS = np.array([b for b in range(33, 127) if not chr(b).isalnum() and b not in _MARKS])


STATISTICS = 12


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a text's form: 12 shares and sizes."""
    data = (text or "").encode()
    words, lines = data.split(), data.splitlines()
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    size, n = max(len(data), 1), max(len(words), 1)
    distinct = len(set(words))
    return [
        np.log1p(len(words)),
        len(data) / n,
        distinct / n,
        # Distinct words against what texts of this length tend to have.
        distinct / n**0.8,
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / max(len(lines), 1),
        len(lines) / n,
        counts[65:91].sum() / max(counts[_LETTERS].sum(), 1),
        counts[48:58].sum() / size,
        counts[_MARKS].sum() / n,
        counts[_SYMBOLS].sum() / n,
        counts[128:].sum() / size,
    ]


def _table(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(text) for text in texts], dtype=np.float64).reshape(len(texts), STATISTICS)


@dataclass
class BoostedTrees:
    """Trees of one depth: for each, its inner nodes level by level, then its leaves."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, smoothing: float = 2.0) -> BoostedTrees:
    """Boosted trees for labels 0 and 1, splitting on histograms of binned values."""
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    ones = labels.sum()
    base = float(np.log((ones + 1) / (len(labels) - ones + 1)))
    if 0 < ones < len(labels):
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
        binned = np.column_stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T, strict=True)])
        total = np.full(len(rows), base)
        for tree in range(trees):
            chance = 1 / (1 + np.exp(-total))
            slope, bend = labels - chance, chance * (1 - chance)
            node = np.zeros(len(rows), dtype=np.int64)
            for level in range(depth):
                first, width = 2**level - 1, 2**level
                best = np.full(width, 1e-6)
                choice = np.zeros((width, 2), dtype=np.int64) - 1
                for f, cut in enumerate(cuts):
                    place = (node - first) * bins + binned[:, f]
                    g, h = (np.bincount(place, v, width * bins).reshape(width, bins).cumsum(axis=1) for v in (slope, bend))
                    sums, masses = g[:, -1:], h[:, -1:]
                    gain = g**2 / (h + smoothing) + (sums - g) ** 2 / (masses - h + smoothing) - sums**2 / (masses + smoothing)
                    gain = np.where((h > 1) & (masses - h > 1), gain, 0)[:, : len(cut)]
                    if gain.shape[1]:
                        at = gain.argmax(axis=1)
                        better = gain[np.arange(width), at] > best
                        best[better] = gain[np.arange(width), at][better]
                        choice[better] = np.column_stack([np.full(width, f), at])[better]
                for i, (f, at) in enumerate(choice):
                    if f >= 0:
                        feature[tree, first + i], threshold[tree, first + i] = f, cuts[f][at]
                node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[tree, node]] > threshold[tree, node])
            g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, bend))
            leaf[tree] = rate * g / (h + smoothing)
            total += leaf[tree, node - inner]
    return BoostedTrees(base, feature, threshold, leaf)


def train_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> BoostedTrees:
    """Learn ``labels.quality`` (0 or 1) from the statistics of whole texts.

    At most ``most`` labelled documents are used, those whose ids hash lowest;
    only their statistics reach the machine that starts the job.  Labels that
    are NULL are left out, and the highest label of a repeated id counts.
    Without labels of both kinds every text gets the same score.
    """
    ship_package(docs.sparkSession)
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "quality": batch.quality, "numbers": list(_table(batch.text))})

    # The sample has a fixed bound, so it may be broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").mapInPandas(measured, "doc_id long, quality int, numbers array<double>")
    found = rows.toPandas().sort_values("doc_id", kind="stable")
    numbers = np.array(found.numbers.tolist(), dtype=np.float64).reshape(len(found), STATISTICS)
    return fit_trees(numbers, found.quality.to_numpy(dtype=np.float64))


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """Chance from 0 to 1 that a whole text is of quality 1; NULL counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(_table(texts)))

    return score(text)
