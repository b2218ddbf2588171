"""Packing of tokenized documents into training sequences by best-fit decreasing.

Each task packs its own documents, group by group, so nothing is shuffled and
memory stays bounded.  Documents longer than a sequence first give off full
windows.  The rests are placed longest first, each into the open window with
the least room that still holds it; a segment tree over the windows' remaining
room finds that window.  The few windows that stay badly filled are emptied and
cut anew into full windows, whose last rest becomes windows of a power of two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ..session import ship_package
from .byte_bpe import byte_characters
from .ids import id_columns, restore_ids

SEQUENCE_TOKENS = 4096
END_ID = 2
# Tokens that a task gathers before it packs them.
GROUP_TOKENS = 1 << 23
# Words whose ids a worker remembers, in each of two generations.
CACHED_WORDS = 700_000
PROBES = ["Packing", "Élève", "straße", "漢字", "don"]

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class RoomTree:
    """Open windows by remaining room; finds the tightest that fits.

    Leaf ``r`` counts the windows with room ``r``; an inner node, those below it.
    """

    def __init__(self, most: int):
        self._size = 1 << most.bit_length()
        self._count = [0] * (2 * self._size)
        self._windows: list[list[int]] = [[] for _ in range(most + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self._size + room
        while node:
            self._count[node] += by
            node >>= 1

    def add(self, room: int, window: int) -> None:
        self._windows[room].append(window)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of at least ``need``."""
        node = self._size + need
        if not self._count[node]:
            while node > 1 and (node & 1 or not self._count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._size:
                node = 2 * node + (not self._count[2 * node])
        room = node - self._size
        self._change(room, -1)
        return room, self._windows[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` (each at most ``capacity``) by window."""
    windows: list[list[int]] = []
    open_windows = RoomTree(capacity)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, window = open_windows.take(lengths[item]) or (capacity, len(windows))
        if window == len(windows):
            windows.append([])
        windows[window].append(item)
        if room > lengths[item]:
            open_windows.add(room - lengths[item], window)
    return windows


def pack_group(documents: list[tuple[int, np.ndarray]], capacity: int) -> Iterator[list[tuple[int, int, int, np.ndarray]]]:
    """Sequences of pieces (doc_id, start, document's tokens, ids)."""
    rests = []
    for doc_id, ids in documents:
        full = len(ids) // capacity * capacity
        for start in range(0, full, capacity):
            yield [(doc_id, start, len(ids), ids[start : start + capacity])]
        if full < len(ids):
            rests.append((doc_id, full, len(ids), ids[full:]))
    loose: list[tuple[int, int, int, np.ndarray]] = []
    for window in best_fit_decreasing([len(piece[3]) for piece in rests], capacity):
        pieces = [rests[i] for i in window]
        if sum(len(piece[3]) for piece in pieces) < capacity - capacity // 64:
            loose += pieces
        else:
            yield pieces
    left = sum(len(piece[3]) for piece in loose)
    while left:
        # Full windows, then the largest power of two that the rest still fills.
        room = size = capacity if left >= capacity else 1 << left.bit_length() - 1
        sequence = []
        while room:
            doc_id, start, total, ids = loose.pop()
            if len(ids) > room:
                loose.append((doc_id, start + room, total, ids[room:]))
                ids = ids[:room]
            sequence.append((doc_id, start, total, ids))
            room -= len(ids)
        left -= size
        yield sequence


class WordTokenizer:
    """Encodes texts word by word with a tokenizer that never joins across
    spaces, remembering the ids of words."""

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition.decode())
        self._characters = dict(enumerate(byte_characters()))
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        # Whether words of letters alone can go straight to the merges.
        self._ends = dict(zip(".,", self._encode_whole([".", ","]), strict=True))
        self._direct = [self._encode_letters(word.lower()) for word in PROBES] == self._encode_whole(PROBES)

    def _encode_letters(self, word: str) -> bytes:
        tokens = self._tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self._characters))
        return np.array([token.id for token in tokens], dtype="<u4").tobytes()

    def _encode_whole(self, words: list[str]) -> list[bytes]:
        return [np.array(found.ids, dtype="<u4").tobytes() for found in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words.  Most are letters with at most one
        full stop or comma; normalising and cutting those takes the tokenizer
        longer than merging them, so that is done here."""
        others = []
        for word in words:
            known = self._older.get(word)
            if known is None:
                end = word[-1:] if word[-1:] in (".", ",") else ""
                letters = word[: len(word) - len(end)]
                low = letters.lower()
                if not (self._direct and letters.isalpha() and low.isalpha() and "\u03a3" not in letters and is_normalized("NFC", letters)):
                    others.append(word)
                    continue
                known = self._recent.get(low) or self._older.get(low) or self._encode_letters(low)
                if end:
                    self._recent[low] = known
                    known += self._ends[end]
            self._recent[word] = known
        self._recent.update(zip(others, self._encode_whole(others), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self._recent) > CACHED_WORDS:
            self._older, self._recent = self._recent, {}
        encoded = []
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            new = set(words).difference(self._recent)
            if new:
                self._learn(new)
            encoded.append(np.frombuffer(b"".join(map(self._recent.__getitem__, words)), dtype="<u4"))
        return encoded


@lru_cache(maxsize=2)
def _tokenizer(definition: bytes) -> WordTokenizer:
    return WordTokenizer(definition)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack every whole text into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, doc_tokens (with the end token), sequence_id, offset (where the
    piece lies in its sequence, without gaps from 0) and ids (little-endian
    unsigned 32-bit integers).  Each token lies in exactly one piece.

    A NULL or empty text is its end token alone; repeated rows are packed each;
    other columns are ignored; no rows give no pieces.  ``tokenizer_path`` is a
    ``tokenizers`` file, for a vocabulary that marks word ends and drops white
    space, on the machine that starts the job.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, "rb") as file:
        definition = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import os

        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _tokenizer(definition.value)
        # Unique over tasks: the task's partition in the high bits.
        sequence_id = TaskContext.get().partitionId() << 40

        def packed(group: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
            nonlocal sequence_id
            rows = []
            for pieces in pack_group(group, capacity):
                offset = 0
                for doc_id, start, total, ids in pieces:
                    rows.append((doc_id, start, len(ids), total, sequence_id, offset, ids.tobytes()))
                    offset += len(ids)
                sequence_id += 1
            frame = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            frame["doc_id"] = pd.array([row[0] for row in rows], dtype="Int64")
            return frame

        group: list[tuple[int, np.ndarray]] = []
        tokens = 0
        for batch in batches:
            restore_ids(batch, "doc_id")
            for first in range(0, len(batch), 256):
                part = batch.iloc[first : first + 256]
                for doc_id, ids in zip(part.doc_id, tokenizer.encode([text or "" for text in part.text]), strict=True):
                    group.append((doc_id, np.concatenate([ids, end])))
                    tokens += len(ids) + 1
                if tokens >= GROUP_TOKENS:
                    yield packed(group)
                    group, tokens = [], 0
        if group:
            yield packed(group)

    return docs.select(*id_columns("doc_id"), "text").mapInPandas(run, PIECES)
