"""Log probabilities of documents by an n-gram model with Katz backoff.

Counts are discounted by Good and Turing's estimate, and what a history loses
goes to the words not seen after it, in proportion to the next lower order, with
weights that make each history's probabilities sum to one.

Documents are cut into blocks of tokens, written once in buckets.  For every
order, blocks send the counts of their distinct n-grams to the key range that
owns them; it stores the totals in the model's tables and answers each block.
The backoff weights are gathered in the same way.  A very common word or history
is one entry for each block, so no key is ever hot, and no task holds more than
a block or a key range.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir, materialize, ship_package
from .ids import id_columns, nullable_ids

ORDER = 2
# Counts above this keep their whole weight.
LARGEST_DISCOUNTED = 5
BLOCK_TOKENS = 2_000_000
# Bytes of text that are cut into tokens at once.
TEXT_BYTES = 1 << 21

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_START, _END = _U(0x5851F42D4C957F2D), _U(0x14057B7EF767814F)

BLOCKS = "block long, doc_ids binary, no_ids binary, ends binary, learnt binary, vocabulary binary, tokens binary"
SENT = "block long, range int, part int, keys binary, first binary, second binary"
ANSWERS = "kind string, block long, range int, part int, keys binary, first binary, second binary"
SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, one to one."""
    values = (values ^ (values >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return values ^ (values >> _U(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base, and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=_U)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """A random number for each byte, the same for A-Z and a-z; which bytes are white space."""
    values = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=_U)
    values[65:91] = values[97:123]
    space = np.zeros(256, dtype=bool)
    space[[32, *range(9, 14)]] = True
    return values, space


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, an end after each text, and where texts end."""
    data = [text.encode() for text in texts]
    sizes = np.array([len(d) + 1 for d in data])
    letters, space = _letters()
    raw = np.frombuffer(b"\n".join([*data, b""]), dtype=np.uint8)
    gap = space[raw]
    starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    stops = np.flatnonzero(gap & np.concatenate([[False], ~gap[:-1]]))
    powers, inverse = _powers(1 << int(len(raw)).bit_length())
    sums = np.concatenate([np.zeros(1, dtype=_U), np.cumsum(letters[raw] * powers[: len(raw)], dtype=_U)])
    words = _mixed((sums[stops] - sums[starts]) * inverse[starts])
    document = np.searchsorted(np.cumsum(sizes), starts, side="right")
    ends = np.cumsum(np.bincount(document, minlength=len(texts)) + 1)
    out = np.full(len(words) + len(texts), _END, dtype=_U)
    out[np.arange(len(words)) + document] = words
    return out, ends


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of whole documents."""
    from pyspark import TaskContext

    block = TaskContext.get().partitionId() << 32
    held: list[tuple] = []

    def whole() -> pd.DataFrame:
        shift = np.cumsum([0, *(len(h[2]) for h in held[:-1])])
        vocabulary, places = np.unique(np.concatenate([h[2] for h in held]), return_inverse=True)
        row = (
            block,
            np.concatenate([h[0] for h in held]).astype("<i8").tobytes(),
            np.concatenate([h[4] for h in held]).astype(bool).tobytes(),
            np.concatenate([h[3] + s for h, s in zip(held, shift, strict=True)]).astype("<i8").tobytes(),
            np.concatenate([h[1] for h in held]).astype(bool).tobytes(),
            vocabulary.tobytes(),
            # Bytes of equal weight together: the high ones are mostly zero.
            np.ascontiguousarray(places.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(),
        )
        return pd.DataFrame([row], columns=[part.split()[0] for part in BLOCKS.split(", ")])

    for batch in batches:
        texts = [text or "" for text in batch.text]
        first, size = 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= TEXT_BYTES or i == len(texts) - 1:
                ids, learnt, missing = (batch[name].to_numpy()[first : i + 1] for name in ("doc_id", "learnt", "no_id"))
                held.append((ids, learnt, *tokens(texts[first : i + 1]), missing))
                first, size = i + 1, 0
                if sum(len(h[2]) for h in held) >= BLOCK_TOKENS:
                    yield whole()
                    held, block = [], block + 1
    if held:
        yield whole()


class _Block:
    """One block's tokens and n-grams of every order."""

    def __init__(self, row, order: int):
        self.block = int(row.block)
        self.doc_ids = nullable_ids(np.frombuffer(row.doc_ids, dtype="<i8"), np.frombuffer(row.no_ids, dtype=bool))
        self.ends = np.frombuffer(row.ends, dtype="<i8")
        self.lengths = np.diff(self.ends, prepend=0)
        learnt = np.repeat(np.frombuffer(row.learnt, dtype=bool), self.lengths)
        places = np.ascontiguousarray(np.frombuffer(row.tokens, dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel()
        grams = np.frombuffer(row.vocabulary, dtype=_U)[places]
        self.starts = self.ends - self.lengths
        first = grams
        self.keys, self.places, self.position, self.counts, self.history = [], [], [], [], [None]
        for n in range(1, order + 1):
            if n > 1:
                # The n-1 tokens before; texts begin after start marks.
                before = np.concatenate([[_START], grams[:-1]])
                before[self.starts] = _START + _U(n)
                self.history.append(before)
                grams = _mixed(before * _U(_BASE) + first)
            keys, position, places = np.unique(grams, return_index=True, return_inverse=True)
            self.keys.append(keys)
            self.position.append(position)
            self.places.append(places)
            self.counts.append(np.bincount(places, learnt, len(keys)).astype("<u4"))


def _spread(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, bytes of equal weight together: easy to compress."""
    return np.ascontiguousarray(np.diff(keys, prepend=_U(0)).view(np.uint8).reshape(-1, 8).T).tobytes()


def _gathered(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(_U).ravel(), dtype=_U)


def _by_range(block: int, part: int, keys: np.ndarray, ranges: int, *values: np.ndarray) -> list[tuple]:
    """One row for each key range that holds some of the sorted ``keys``."""
    bounds = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=_U)
    at = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
    return [(block, i, part, _spread(keys[a:b]), *(v[a:b].tobytes() for v in values)) for i, (a, b) in enumerate(zip(at, at[1:], strict=False)) if a < b]


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[part.split()[0] for part in schema.split(", ")])


def _merged(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list[int]]:
    keys = [_gathered(k) for k in rows["keys"]]
    return *np.unique(np.concatenate(keys), return_inverse=True), np.cumsum([0, *map(len, keys)]).tolist()


def _total_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """Sum a key range's counts; answer blocks with totals and with which n-grams are theirs to weigh."""
    rows, out = rows.sort_values(["part", "block"]), []
    for part, group in rows.groupby("part"):
        keys, places, at = _merged(group)
        counts = np.concatenate([np.frombuffer(c, dtype="<u4") for c in group["first"]])
        totals = np.bincount(places, counts, len(keys)).astype("<i8")
        seen = np.flatnonzero(counts)
        own = np.zeros(len(counts), dtype=bool)
        own[seen[np.unique(places[seen], return_index=True)[1]]] = True
        for block, a, b in zip(group["block"], at, at[1:], strict=False):
            out.append(("answer", block, group["range"].iloc[0], part, None, totals[places[a:b]].astype("<u4").tobytes(), np.packbits(own[a:b]).tobytes()))
        known = totals > 0
        spectrum = np.bincount(np.minimum(totals[known], LARGEST_DISCOUNTED + 2), minlength=LARGEST_DISCOUNTED + 3)
        spectrum[0] = totals.sum()
        out.append(("ngrams", -1, group["range"].iloc[0], part, keys[known].tobytes(), totals[known].tobytes(), spectrum.astype("<i8").tobytes()))
    return _frame(out, ANSWERS)


def _total_weights(rows: pd.DataFrame) -> pd.DataFrame:
    """Sum what histories lose and what their seen words have at the lower order.

    The answer is the weight of a history times its count, and whether one more
    count is set apart for unseen words because no discount leaves them any.
    """
    rows = rows.sort_values("block")
    keys, places, at = _merged(rows)
    lost, lower = (np.bincount(places, np.concatenate([np.frombuffer(c, dtype="<f8") for c in rows[name]]), len(keys)) for name in ("first", "second"))
    extra = lost <= 0
    weight = np.where(extra, 1.0, lost) / np.maximum(1 - lower, 1e-12)
    part, span = rows["part"].iloc[0], rows["range"].iloc[0]
    out = [("answer", block, span, part, None, weight[places[a:b]].tobytes(), extra[places[a:b]].tobytes()) for block, a, b in zip(rows["block"], at, at[1:], strict=False)]
    return _frame([*out, ("weights", -1, span, part, keys.tobytes(), weight.tobytes(), extra.tobytes())], ANSWERS)


def discounts(spectrum: np.ndarray) -> np.ndarray:
    """Weights of counts 0 to ``LARGEST_DISCOUNTED`` + 1 (all larger ones).

    ``spectrum[r]`` tells how many n-grams occur r times.  Where too few do for
    Good and Turing's estimate, half a count is taken off instead.
    """
    r = np.arange(LARGEST_DISCOUNTED + 2)
    out = np.where(r > 0, (r - 0.5) / np.maximum(r, 1), 0.0)
    out[-1] = 1.0
    if (spectrum[1 : LARGEST_DISCOUNTED + 2] > 0).all():
        common = (LARGEST_DISCOUNTED + 1) * spectrum[LARGEST_DISCOUNTED + 1] / spectrum[1]
        r = r[1:-1]
        found = ((r + 1) * spectrum[r + 1] / (r * spectrum[r]) - common) / (1 - common) if common < 1 else np.zeros(len(r))
        if ((found > 0) & (found < 1)).all():
            out[1:-1] = found
    return out


class _Model:
    """Global figures: tokens, distinct tokens, documents, and discounts by order."""

    def __init__(self, spectra: dict[int, np.ndarray], documents: int):
        self.tokens, self.documents = int(spectra[1][0]), documents
        self.words = int(spectra[1][1:].sum())
        self.discounts = {n: discounts(s) for n, s in spectra.items()}
        d, s = self.discounts[1], spectra[1]
        small = np.arange(LARGEST_DISCOUNTED + 1)
        lost = float(((1 - d[small]) * small * s[small])[1:].sum())
        # Unknown words share what the known ones lose, or one count set apart.
        self.total = self.tokens + (lost <= 0)
        self.unknown = (lost if lost > 0 else 1.0) / self.total

    def kept(self, n: int, counts: np.ndarray) -> np.ndarray:
        return self.discounts[n][np.minimum(counts, LARGEST_DISCOUNTED + 1)] * counts


def _probabilities(block: _Block, model: _Model, answers: dict, n: int) -> np.ndarray:
    """Probability of every token given the n-1 before it, from lower orders up."""
    counts = answers[n][0][block.places[n - 1]]
    if n == 1:
        return np.where(counts > 0, model.kept(1, counts) / model.total, model.unknown)
    lower = _probabilities(block, model, answers, n - 1)
    before = np.concatenate([[0], answers[n - 1][0][block.places[n - 2]][:-1]])
    before[block.starts] = model.documents
    places = np.unique(block.history[n - 1], return_inverse=True)[1]
    weight, extra = (a[places] for a in answers[-n])
    size = np.maximum(before + extra, 1)
    return np.where(before == 0, lower, np.where(counts > 0, model.kept(n, counts) / size, weight / size * lower))


def _received(rows: pd.DataFrame, block: _Block) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """A block's answers by order; those on backoff weights under the negative order."""
    out = {}
    for part, group in rows.sort_values("range").groupby("part"):
        if part > 0:
            first = np.concatenate([np.frombuffer(x, dtype="<u4") for x in group["first"]]).astype(np.int64)
            sizes = [len(x) // 4 for x in group["first"]]
            second = np.concatenate([np.unpackbits(np.frombuffer(x, dtype=np.uint8), count=k) for x, k in zip(group["second"], sizes, strict=True)]).astype(bool)
        else:
            first = np.concatenate([np.frombuffer(x, dtype="<f8") for x in group["first"]])
            second = np.concatenate([np.frombuffer(x, dtype=bool) for x in group["second"]])
        out[int(part)] = first, second
    return out


def score_documents(docs: DataFrame, learnt: Column, order: int = ORDER) -> DataFrame:
    """Score every whole text with a model of those for which ``learnt`` holds.

    Returns doc_id, n_tokens (words in lower-case A-Z, and one end), n_known
    (tokens seen in training), train_tokens, base_score (log10 probability by
    single tokens with one added to each count) and score (by this model).
    A NULL or empty text is its end alone; all unknown words count as one word.
    Without training texts every token has the unknown word's probability, 1.
    Repeated rows are scored each; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    run = uuid.uuid4().hex
    folder, table = f"{checkpoint_dir(spark)}/ngrams-{run}", f"token_blocks_{run}"
    shuffles = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(*id_columns("doc_id"), "text", F.coalesce(learnt, F.lit(False)).alias("learnt"))
    rows.mapInPandas(_cut, BLOCKS).write.option("compression", "zstd").bucketBy(shuffles, "block").saveAsTable(table)
    blocks = spark.table(table)
    size = blocks.agg(F.sum(F.octet_length("tokens") / 4)).first()[0] or 0
    ranges = int(size // BLOCK_TOKENS) + 1

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = _Block(row, order)
                for n in range(1, order + 1):
                    yield _frame(_by_range(block.block, n, block.keys[n - 1], ranges, block.counts[n - 1], block.counts[n - 1][:0]), SENT)

    def stored(sent: DataFrame, total, name: str) -> DataFrame:
        """Total what blocks sent, by key range; keep the model's tables and the answers."""
        sent.groupBy("range").applyInPandas(total, ANSWERS).write.option("compression", "zstd").partitionBy("kind").parquet(f"{folder}/{name}")
        return spark.read.schema(ANSWERS).parquet(f"{folder}/{name}")

    found = stored(blocks.mapInPandas(counted, SENT), _total_counts, "counts")
    spectra = {n: np.zeros(LARGEST_DISCOUNTED + 3, dtype=np.int64) for n in range(1, order + 1)}
    for row in found.where("kind = 'ngrams'").select("part", "second").toLocalIterator():
        spectra[row.part] += np.frombuffer(row.second, dtype="<i8")
    model = _Model(spectra, rows.where("learnt").count())
    answers = found.where("kind = 'answer'")

    for n in range(2, order + 1):

        def weighed(state: pd.DataFrame, received: pd.DataFrame) -> pd.DataFrame:
            block = _Block(next(state.itertuples()), n)
            got = _received(received, block)
            counts, own = got[n]
            at = block.position[n - 1][own]
            histories, places = np.unique(block.history[n - 1], return_inverse=True)
            lower = _probabilities(block, model, got, n - 1)[at]
            lost = counts[own] - model.kept(n, counts[own])
            sums = (np.bincount(places[at], values, len(histories)) for values in (lost, lower))
            return _frame(_by_range(block.block, -n, histories, ranges, *sums), SENT)

        sent = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(weighed, SENT)
        answers = answers.unionByName(stored(sent, _total_weights, f"weights-{n}").where("kind = 'answer'"))

    def scored(state: pd.DataFrame, received: pd.DataFrame) -> pd.DataFrame:
        block = _Block(next(state.itertuples()), order)
        got = _received(received, block)
        counts = got[1][0][block.places[0]]
        base = np.log10((counts + 1) / (model.tokens + 1.0 * (model.words + 1)))
        sums = (np.add.reduceat(values, block.starts) for values in (counts > 0, base, np.log10(_probabilities(block, model, got, order))))
        known, base, score = sums
        return pd.DataFrame({"doc_id": block.doc_ids, "n_tokens": block.lengths, "n_known": known, "train_tokens": model.tokens, "base_score": base, "score": score})

    scores = materialize(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(scored, SCORES))
    spark.sql(f"DROP TABLE {table}")
    return scores
