"""Ranked lexical search, best first, over blocks of an inverted index.

``index_documents`` cuts the documents into blocks, one row each, which hold
their posting lists.  ``search`` reads a block at a time.  There, a sparse
table over each posting list gives the highest impact a term has in any range of
documents, and the sum over a query's terms bounds the score of the range.  The
range of the highest bound is split at its document of highest impact, which is
scored, until no range can hold a better document than those found.

Scores are integers: a term's weight times its saturated frequency, less in
longer documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import work_folder

# Bytes of text, and documents, after which a block is closed.
BLOCK_BYTES = 16_000_000
BLOCK_DOCUMENTS = 20_000

# Bytes of query texts that are searched for in one pass over the index.
PASS_BYTES = 8_000_000

# ASCII letters in lower case, digits and all bytes of other scripts; the rest parts terms.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

INDEX = "documents long, tokens long, terms array<string>, sizes array<int>, doc_ids binary, lengths binary, members binary, counts binary"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return (text or "").encode().translate(_FOLD).split()


class _Numbers(dict):
    """Numbers terms in the order they are first asked for."""

    def __init__(self) -> None:
        self.next = count()

    def __missing__(self, term: bytes) -> int:
        self[term] = number = next(self.next)
        return number


def _block(doc_ids: list[int], texts: list[np.ndarray], numbers: _Numbers) -> pd.DataFrame:
    """One row: documents by id, and for each term its documents' places and its frequency there."""
    order = sorted(range(len(doc_ids)), key=doc_ids.__getitem__)
    lengths = np.array([len(texts[i]) for i in order], dtype=np.int64)
    place = np.repeat(np.arange(len(order)), lengths)
    term = np.concatenate([texts[i] for i in order])
    pairs, counts = np.unique(term * len(order) + place, return_counts=True)
    return pd.DataFrame(
        {
            "documents": [len(order)],
            "tokens": [lengths.sum()],
            "terms": [[t.decode() for t in numbers]],
            "sizes": [np.bincount(pairs // len(order), minlength=len(numbers)).astype(np.int32)],
            "doc_ids": [np.array([doc_ids[i] for i in order], dtype=np.int64).tobytes()],
            "lengths": [lengths.tobytes()],
            "members": [(pairs % len(order)).astype(np.int32).tobytes()],
            "counts": [counts.astype(np.int32).tobytes()],
        }
    )


def index_documents(docs: DataFrame) -> DataFrame:
    """An inverted index of ``docs`` (doc_id, text) in blocks of neighbouring rows.

    Documents without terms and those without an id aren't in it.
    """
    ship_package(docs.sparkSession)

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        doc_ids, texts, numbers, size = [], [], _Numbers(), 0
        for batch in batches:
            for doc_id, text in zip(batch.doc_id, batch.text, strict=True):
                if terms := terms_of(text):
                    doc_ids.append(int(doc_id))
                    texts.append(np.fromiter(map(numbers.__getitem__, terms), dtype=np.int64, count=len(terms)))
                    size += len(text)
                if size >= BLOCK_BYTES or len(doc_ids) >= BLOCK_DOCUMENTS:
                    yield _block(doc_ids, texts, numbers)
                    doc_ids, texts, numbers, size = [], [], _Numbers(), 0
        if doc_ids:
            yield _block(doc_ids, texts, numbers)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null").mapInPandas(indexed, INDEX)


class Postings:
    """The posting lists of some terms in one block, end to end, under one sparse table.

    Level k of the table holds, for every place, where the highest of the next
    2^k impacts lies; a range within a list never reads beyond it.
    """

    def __init__(self, row: pd.Series, weights: dict[str, int], documents: int, tokens: int):
        self.doc_ids = np.frombuffer(row.doc_ids, dtype=np.int64)
        lengths = np.frombuffer(row.lengths, dtype=np.int64)
        ends = np.cumsum(row.sizes, dtype=np.int64)
        members, counts = (np.frombuffer(data, dtype=np.int32) for data in (row.members, row.counts))
        size = 50 + (50 * lengths * documents) // tokens
        wanted = [(i, term) for i, term in enumerate(row.terms) if term in weights]
        self.number = {term: i for i, (_, term) in enumerate(wanted)}
        spans = [slice(ends[i - 1] if i else 0, ends[i]) for i, _ in wanted]
        self.starts = np.cumsum([0] + [s.stop - s.start for s in spans])
        self.members = np.concatenate([members[s] for s in spans] or [members[:0]]).astype(np.int64)
        frequency = np.concatenate([counts[s] for s in spans] or [counts[:0]]).astype(np.int64)
        weight = np.repeat([weights[term] for _, term in wanted], np.diff(self.starts)).astype(np.int64)
        self.impact = weight * ((1_000_000_000 * frequency) // (1000 * frequency + 20 * size[self.members]))
        # One increasing key over all lists, to find a document in any of them.
        self.key = np.repeat(np.arange(len(wanted)), np.diff(self.starts)) * len(self.doc_ids) + self.members
        longest = int(np.diff(self.starts).max(initial=1))
        self.table = np.zeros((longest.bit_length(), len(self.impact)), dtype=np.int32)
        self.table[0] = np.arange(len(self.impact))
        for level in range(1, len(self.table)):
            width, below = 1 << (level - 1), self.table[level - 1]
            low, high = below[:-width], below[width:]
            self.table[level, :-width] = np.where(self.impact[high] > self.impact[low], high, low)

    def highest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the highest impact of each range [low, high) of places lies; -1 in an empty one."""
        peak = np.full(low.shape, -1)
        some = high > low
        low, high = low[some], high[some]
        level = np.frexp(high - low)[1] - 1
        first, last = self.table[level, low], self.table[level, high - (1 << level)]
        peak[some] = np.where(self.impact[last] > self.impact[first], last, first)
        return peak


def best_documents(block: Postings, terms: np.ndarray, top: int, floor: tuple[int, int] | None = None, step: int = 64) -> list[tuple[int, int]]:
    """The ``top`` documents of a block for some terms, as (score, -doc_id), best last.

    ``floor`` is a document found elsewhere that others must beat.  Ranges are
    split ``step`` at a time at first, then in growing numbers.
    """
    width = len(block.doc_ids)
    # A range of documents, where it lies in each term's list, and its bound.
    start, stop = np.zeros(1, dtype=np.int64), np.full(1, width)
    low, high = block.starts[terms][None, :], block.starts[terms + 1][None, :]
    peak = block.highest(low, high)
    bound = np.where(peak >= 0, block.impact[peak], 0).sum(axis=1)
    scores, ids = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    while len(start):
        # The highest bounds first.
        if len(start) > step:
            near = np.argpartition(-bound, step - 1)
            now, later = near[:step], near[step:]
        else:
            now, later = np.arange(len(start)), np.arange(0)
        step = min(2 * step, 8192)
        heights = np.where(peak[now] >= 0, block.impact[peak[now]], -1)
        split = block.members[peak[now, heights.argmax(axis=1)]]
        # In ascending order each one is found close to the one before.
        order = np.argsort(split)
        now, split = now[order], split[order]
        at = np.searchsorted(block.key, terms[:, None] * width + split).T
        held = (at < high[now]) & (block.members[np.minimum(at, len(block.members) - 1)] == split[:, None])
        scores = np.concatenate([scores, np.where(held, block.impact[np.minimum(at, len(block.impact) - 1)], 0).sum(axis=1)])
        ids = np.concatenate([ids, block.doc_ids[split]])
        if len(scores) > top:
            kept = np.lexsort((ids, -scores))[:top]
            scores, ids = scores[kept], ids[kept]
        if len(scores) == top:
            last = np.lexsort((ids, -scores))[-1]
            floor = max(floor or (0, 0), (int(scores[last]), -int(ids[last])))
        # Both halves of each range, without the document between.
        start_new, stop_new = np.concatenate([start[now], split + 1]), np.concatenate([split, stop[now]])
        low_new, high_new = np.concatenate([low[now], at + held]), np.concatenate([at, high[now]])
        peak_new = block.highest(low_new, high_new)
        bound_new = np.where(peak_new >= 0, block.impact[peak_new], 0).sum(axis=1)
        start, stop = np.concatenate([start[later], start_new]), np.concatenate([stop[later], stop_new])
        low, high = np.concatenate([low[later], low_new]), np.concatenate([high[later], high_new])
        peak, bound = np.concatenate([peak[later], peak_new]), np.concatenate([bound[later], bound_new])
        open_ = bound > 0
        if floor:
            lowest = block.doc_ids[np.minimum(start, width - 1)]
            open_ &= (bound > floor[0]) | ((bound == floor[0]) & (lowest < -floor[1]))
        start, stop, low, high, peak, bound = (a[open_] for a in (start, stop, low, high, peak, bound))
    return sorted(zip(scores.tolist(), (-ids).tolist(), strict=True))


def search(index: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents for each query (item_id, text).

    Only scores above 0 count; equal ones rank by doc_id.  Rows that repeat an
    item_id are one query, NULL texts have no terms, and a query without terms or
    without an id has no rows.  A repeated doc_id is ranked as often as it occurs.
    All documents are searched; queries go to the index in passes of bounded size.
    """
    spark = index.sparkSession
    ship_package(spark)
    queries = queries.where("item_id is not null")
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES)
    documents, tokens = 0, 0
    if passes:
        documents, tokens = index.agg(F.sum("documents"), F.sum("tokens")).first()
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    if not documents:
        return found.selectExpr("item_id", "0 rank", "doc_id", "score")
    for number in range(passes):
        part = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).select("item_id", "text").toPandas()
        wanted: dict[int, set[str]] = {}
        for item, text in zip(part.item_id, part.text, strict=True):
            wanted.setdefault(item, set()).update(t.decode() for t in terms_of(text))
        known = spark.createDataFrame(pd.DataFrame({"term": sorted(set().union(*wanted.values()))}), "term string")
        # The pass has a fixed bound, so its terms may be broadcast.
        lists = index.select(F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("sizes").alias("size")))).join(F.broadcast(known), "term")
        frequency = lists.groupBy("term").agg(F.sum("size").alias("size")).toPandas()
        weights = {
            t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in zip(frequency.term, frequency["size"], strict=True)
        }
        found = found.unionByName(index.mapInPandas(_searcher(wanted, weights, int(documents), int(tokens), top), found.schema))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _searcher(wanted: dict[int, set[str]], weights: dict[str, int], documents: int, tokens: int, top: int):
    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # What a task finds in one block is to be beaten in its next ones.
        best: dict[int, list[tuple[int, int]]] = {item: [] for item in wanted}
        for batch in batches:
            for row in batch.itertuples():
                block = Postings(row, weights, documents, tokens)
                for item, terms in wanted.items():
                    numbers = np.array(sorted(block.number[t] for t in terms if t in block.number), dtype=np.int64)
                    if len(numbers):
                        before = best[item]
                        floor = before[0] if len(before) == top else None
                        best[item] = sorted(before + best_documents(block, numbers, top, floor))[-top:]
        rows = [(item, -negative, score) for item, kept in best.items() for score, negative in kept if score > 0]
        yield pd.DataFrame(rows, columns=["item_id", "doc_id", "score"]).astype("int64")

    return searched


def search_documents(docs: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """Index ``docs``, keep the index as a table in the shared folder, and search it for all ``queries``."""
    folder = work_folder(docs.sparkSession, "search-index")
    index_documents(docs).write.parquet(folder)
    return search(docs.sparkSession.read.parquet(folder), queries, top)
