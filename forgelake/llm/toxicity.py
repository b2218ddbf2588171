"""Toxic documents by a convolutional network over hashed words.

Every word has two hashed vectors, one for the word and one for its stem, so that
new forms of a known word count as well.  Filters of several widths slide over
the text, each keeps its highest value (max pooling), and a logistic layer weighs
those.  The network is trained in numpy on a bounded sample.  A threshold for
each language, told by the text's own function words, places the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

# Most labelled documents that a model learns from, and the most words of each:
# longer ones are scored like any other, but not learned from.
TRAINING_DOCUMENTS = 8_000
TRAINING_WORDS = 4_000

# Scores from here on mean toxic, in every language.
TOXIC = 0.7

BUCKETS = 1 << 16
WIDTHS = (1, 2, 3)
# Words that a text is scored in at a time.
STRETCH = 50_000

# ASCII letters in lower case, digits and all bytes of other scripts; the rest parts words.
_FOLD = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

# Common function words by which languages are told apart.
FUNCTION_WORDS = {
    "en": "the of and to that was for with",
    "de": "der und das ist nicht mit von den",
    "fr": "le les des et est une du dans",
    "es": "el los las y por una del con",
}
# Bytes of a word's stem.
STEM = 7


def _hash(word: bytes) -> int:
    """16 bits for the word below 16 for its stem; a stem that is cut counts apart from the same word."""
    return crc32(word) & 0xFFFF | crc32(word[:STEM], len(word) > STEM) & 0xFFFF0000


_MARKS = sorted((_hash(word.encode()), at) for at, words in enumerate(FUNCTION_WORDS.values()) for word in words.split())
_MARK, _MARK_LANGUAGE = (np.array(column) for column in zip(*_MARKS, strict=True))


def word_hashes(text: str | None) -> np.ndarray:
    """A 32-bit hash of every word of a text, in order."""
    words = (text or "").encode().translate(_FOLD).split()
    return np.fromiter(map(_hash, words), dtype=np.uint32, count=len(words))


def language_of(words: np.ndarray) -> int:
    """The language whose function words are most frequent; one more number for none."""
    at = np.minimum(np.searchsorted(_MARK, words), len(_MARK) - 1)
    found = np.bincount(_MARK_LANGUAGE[at[_MARK[at] == words]], minlength=len(FUNCTION_WORDS))
    return int(found.argmax()) if found.any() else len(FUNCTION_WORDS)


@dataclass
class TextFilters:
    """Word vectors (two tables), filters by width (offset, vector, filter), and the last layer."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    floor: list[np.ndarray]
    weight: np.ndarray
    base: np.ndarray
    threshold: np.ndarray

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "responses"}

    @cached_property
    def responses(self) -> list[np.ndarray]:
        """What each word hash adds to each filter at each offset: (table, bucket, offset, filter)."""
        half = self.vectors.shape[2]
        return [np.stack([np.einsum("bd,odf->bof", table, f[:, i * half : (i + 1) * half]) for i, table in enumerate(self.vectors)]) for f in self.filters]

    def logit(self, words: np.ndarray) -> float:
        """The network's answer for one text, however long."""
        padded = np.concatenate([words, np.zeros(max(WIDTHS), dtype=np.uint32)])
        low, high = buckets(padded)
        best = np.zeros(len(self.weight))
        for start in range(0, max(len(words), 1), STRETCH):
            n = min(STRETCH, max(len(words), 1) - start)
            pooled = []
            for width, table, floor in zip(WIDTHS, self.responses, self.floor, strict=True):
                total = sum(table[0, low[start + o : start + o + n], o] + table[1, high[start + o : start + o + n], o] for o in range(width))
                pooled.append(total.max(axis=0) + floor)
            best = np.maximum(best, np.concatenate(pooled))
        return float(best @ self.weight + self.base[0])

    def probability(self, text: str | None) -> float:
        words = word_hashes(text)
        distance = self.logit(words) - self.threshold[language_of(words)]
        return float(1 / (1 + np.exp(-np.clip(distance, -30, 30)) * (1 / TOXIC - 1)))


def buckets(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of a word and of its stem in their tables."""
    return words % BUCKETS, (words >> 16) % BUCKETS


def fit_filters(texts: list[np.ndarray], labels: np.ndarray, size: int = 8, count: int = 8, epochs: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 7) -> TextFilters:
    """Train on texts given as word hashes, with Adam; without labels of both kinds, all weights stay zero."""
    rng = np.random.default_rng(seed)
    model = TextFilters(
        vectors=rng.normal(0, 0.1, (2, BUCKETS, size)).astype(np.float32),
        filters=[rng.normal(0, 0.3, (width, 2 * size, count)).astype(np.float32) for width in WIDTHS],
        floor=[np.zeros(count, dtype=np.float32) for _ in WIDTHS],
        weight=np.zeros(count * len(WIDTHS), dtype=np.float32),
        base=np.zeros(1, dtype=np.float32),
        threshold=np.zeros(len(FUNCTION_WORDS) + 1),
    )
    if not 0 < labels.sum() < len(labels):
        return model
    # The first number of each vector starts as evidence: how far the word's share
    # of toxic texts lies above that of all.  So a few hundred texts are enough.
    for table, half in enumerate((0, size)):
        model.vectors[table, :, 0] = evidence([buckets(text)[table] for text in texts], labels)
        for filters in model.filters:
            filters[:, half] = 0.5 / len(filters)
    model.weight += 0.3
    model.base += np.log(labels.mean() / (1 - labels.mean()))
    parameters = [model.vectors, *model.filters, *model.floor, model.weight, model.base]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for first in range(0, len(order), batch):
            step += 1
            chosen = order[first : first + batch]
            slopes = _slopes(model, [texts[i] for i in chosen], labels[chosen])
            for p, slope, mean, square in zip(parameters, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
    return model


def evidence(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """By bucket: toxic texts that hold it beyond those expected, in standard deviations."""
    toxic, every = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for text, label in zip(texts, labels, strict=True):
        held = np.unique(text)
        every[held] += 1
        toxic[held] += label
    share = labels.mean()
    return (toxic - share * every) / np.sqrt(share * (1 - share) * every + 1)


def _slopes(model: TextFilters, texts: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean loss; only each filter's best position in a text has any."""
    pad = np.zeros(max(WIDTHS), dtype=np.uint32)
    words = np.concatenate([part for text in texts for part in (text, pad)])
    low, high = buckets(words)
    vectors = np.concatenate([model.vectors[0, low], model.vectors[1, high]], axis=1)
    ends = np.cumsum([len(text) + len(pad) for text in texts])
    spans = [(end - len(text) - len(pad), max(len(text), 1)) for text, end in zip(texts, ends, strict=True)]
    places, values = [], []
    for width, filters, floor in zip(WIDTHS, model.filters, model.floor, strict=True):
        n = len(words) - width + 1
        heat = sum(vectors[o : o + n] @ filters[o] for o in range(width))
        place = np.array([start + heat[start : start + size].argmax(axis=0) for start, size in spans])
        places.append(place)
        values.append(np.maximum(np.take_along_axis(heat, place, axis=0) + floor, 0))
    pooled = np.concatenate(values, axis=1)
    wrong = (1 / (1 + np.exp(-(pooled @ model.weight + model.base[0]))) - labels) / len(labels)
    back = np.where(pooled > 0, wrong[:, None] * model.weight, 0)
    of_vectors = np.zeros_like(model.vectors)
    of_filters, of_floor = [], []
    half = model.vectors.shape[2]
    for i, (width, filters, place) in enumerate(zip(WIDTHS, model.filters, places, strict=True)):
        slope = back[:, i * place.shape[1] : (i + 1) * place.shape[1]]
        of_floor.append(slope.sum(axis=0))
        of_filters.append(np.stack([np.einsum("tf,tfd->df", slope, vectors[place + o]) for o in range(width)]))
        for o in range(width):
            share = slope[:, :, None] * filters[o].T
            np.add.at(of_vectors[0], low[place + o], share[:, :, :half])
            np.add.at(of_vectors[1], high[place + o], share[:, :, half:])
    return [of_vectors, *of_filters, *of_floor, pooled.T @ wrong, wrong.sum(keepdims=True)]


def best_threshold(logits: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the gap between logits that parts the two labels with the fewest errors."""
    order = np.argsort(logits, kind="stable")
    cuts = np.concatenate([[-np.inf], logits[order], [np.inf]])
    ones = labels[order]
    errors = np.concatenate([[0], np.cumsum(ones)]) + np.concatenate([np.cumsum((1 - ones)[::-1])[::-1], [0]])
    middles = np.clip((cuts[:-1] + cuts[1:]) / 2, logits.min() - 1, logits.max() + 1)
    # Of equally good cuts, that in the widest gap.
    gaps = np.where(errors == errors.min(), np.minimum(np.diff(cuts), 1e6), -1)
    return float(middles[gaps.argmax()])


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, longest: int = TRAINING_WORDS) -> TextFilters:
    """Learn ``labels.toxic`` (0 or 1) from texts alone.

    At most ``most`` labelled documents of up to ``longest`` words are used,
    those whose ids hash lowest; their word hashes reach the machine that
    starts the job.  Every fourth of them sets the thresholds.  A language with
    fewer than 20 documents of either label there shares the common threshold.
    NULL labels are left out, and a repeated id counts once, with its highest
    label.  Without labels of both kinds all texts get the same score.
    """
    ship_package(docs.sparkSession)
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [word_hashes(text) for text in batch.text]
            rows = pd.DataFrame({"doc_id": batch.doc_id, "toxic": batch.toxic, "words": [w.tobytes() for w in words]})
            yield rows[[len(w) <= longest for w in words]]

    # The sample has a fixed bound, so it may be broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").mapInPandas(hashed, "doc_id long, toxic int, words binary")
    found = rows.groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("words").alias("words")).orderBy(F.xxhash64("doc_id")).toPandas()
    texts = [np.frombuffer(words, dtype=np.uint32) for words in found.words]
    marks = found.toxic.to_numpy(dtype=np.float64)
    checked = np.arange(len(texts)) % 4 == 3
    model = fit_filters([t for t, c in zip(texts, checked, strict=True) if not c], marks[~checked])
    return set_thresholds(model, [t for t, c in zip(texts, checked, strict=True) if c], marks[checked])


def set_thresholds(model: TextFilters, texts: list[np.ndarray], labels: np.ndarray, least: int = 20) -> TextFilters:
    """Place each language's threshold by texts that the network hasn't learned from."""
    if 0 < labels.sum() < len(labels):
        logits = np.array([model.logit(text) for text in texts])
        languages = np.array([language_of(text) for text in texts])
        model.threshold[:] = best_threshold(logits, labels)
        for language in range(len(model.threshold)):
            own = languages == language
            if least <= labels[own].sum() <= own.sum() - least:
                model.threshold[language] = best_threshold(logits[own], labels[own])
    return model


def toxicity_score(text: Column, model: TextFilters) -> Column:
    """How likely a whole text is toxic, from 0 to 1 (``TOXIC`` at its language's threshold); NULL counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.probability(text) for text in texts], dtype="float64")

    return score(text)
