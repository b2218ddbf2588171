"""Byte-level BPE encoding and decoding with a sentencepiece model built from ranks.

A rank file lists every token's bytes with its merge rank.  From it,
``serialize_model`` writes a sentencepiece BPE model directly, without
training: each token becomes a piece whose bytes are mapped to printable
characters, scored by its negative rank, under identity normalisation.  The
highest score merges first, so the model repeats the merges of the rank file.
Texts are cut by the split pattern and each part is encoded on its own;
decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame

from ..session import ship_package
from .ids import id_columns, restore_ids

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words whose ids a worker remembers, in each of two generations.
CACHED_WORDS = 200_000


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def byte_characters() -> list[str]:
    """One printable character for each byte: itself where it is printable,
    otherwise the next free character from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def serialize_model(ranks: dict[bytes, int]) -> bytes:
    """The sentencepiece model (protocol buffer bytes) of a rank table.

    Piece ``i`` is the token of rank ``i``; the unknown piece, which no text
    reaches, comes last.  Ranks must run from 0 without gaps.
    """
    characters = byte_characters()
    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    normal, unknown, bpe = 1, 2, 2
    pieces = b"".join(
        _message(1, _message(1, "".join(characters[b] for b in token).encode()) + b"\x15" + struct.pack("<f", -rank) + _number(3, normal))
        for rank, token in enumerate(tokens)
    )
    last = _message(1, _message(1, b"<unk>") + b"\x15" + struct.pack("<f", 0.0) + _number(3, unknown))
    trainer = _number(3, bpe) + _number(4, len(tokens) + 1) + _number(40, len(tokens))
    # Neither a dummy prefix, nor removed or escaped white space.
    normalizer = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return pieces + last + _message(2, trainer) + _message(3, normalizer)


class ByteCodec:
    """Encodes texts to ids and ids to bytes with one rank table."""

    def __init__(self, rank_data: bytes):
        import regex
        import sentencepiece

        ranks = read_ranks(rank_data)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._model = sentencepiece.SentencePieceProcessor(model_proto=serialize_model(ranks))
        self._map = dict(enumerate(byte_characters()))
        self._ranks = ranks
        self._bytes = sorted(ranks, key=ranks.__getitem__)
        # Ids of words that follow a space, in two generations.
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _encode_parts(self, texts: list[str]) -> list[bytes]:
        """Cut each text by the split pattern and encode each part on its own."""
        cut = [[part.encode() for part in self._split(text)] for text in texts]
        # A part that is itself a token has that token's id, whatever its merges.
        ids = {part: struct.pack("<I", self._ranks[part]) for parts in cut for part in parts if part in self._ranks}
        merged = list({part for parts in cut for part in parts}.difference(ids))
        pieces = self._model.encode([part.decode("latin-1").translate(self._map) for part in merged], num_threads=1) if merged else []
        ids.update((part, struct.pack(f"<{len(found)}I", *found)) for part, found in zip(merged, pieces, strict=True))
        return [b"".join(map(ids.__getitem__, parts)) for parts in cut]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers.

        The pattern always cuts before a space that stands between two other
        characters, so words are looked up with the space before them.  A text
        in which a space meets other white space, or ends the text, is cut as a whole.
        """
        first, *words = text.split(" ")
        if len(self._recent) > CACHED_WORDS:
            self._older, self._recent = self._recent, {}
        new = set(words).difference(self._recent)
        if new:
            if any(not word or word[0].isspace() or word[-1].isspace() for word in new) or first[-1:].isspace():
                return self._encode_parts([text])[0]
            known = {word for word in new if word in self._older}
            self._recent.update((word, self._older[word]) for word in known)
            fresh = list(new - known)
            self._recent.update(zip(fresh, self._encode_parts([f" {word}" for word in fresh]), strict=True))
        elif first[-1:].isspace():
            return self._encode_parts([text])[0]
        return self._encode_parts([first])[0] + b"".join(map(self._recent.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._bytes.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def _codec(rank_data: bytes) -> ByteCodec:
    return ByteCodec(rank_data)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every whole text: (doc_id, ids binary), ids as little-endian
    unsigned 32-bit integers.

    A NULL text counts as empty and has no ids.  Other columns are ignored,
    repeated rows are encoded each.  ``ranks_path`` is a file on the machine
    that starts the job; its contents (a fixed vocabulary) travel to the tasks.
    """
    return _mapped(docs.select("doc_id", "text"), "doc_id long, ids binary", ranks_path, lambda codec, text: codec.encode(text or ""))


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Turn ids back into the bytes of each text: (doc_id, ids, decoded binary)."""
    return _mapped(encoded.select("doc_id", "ids"), "doc_id long, ids binary, decoded binary", ranks_path, lambda codec, ids: codec.decode(ids or b""))


def _mapped(rows: DataFrame, schema: str, ranks_path: str, turn) -> DataFrame:
    spark = rows.sparkSession
    ship_package(spark)
    with open(ranks_path, "rb") as file:
        data = spark.sparkContext.broadcast(file.read())
    given = schema.count(",")
    source, result = rows.columns[-1], schema.split()[-2]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(data.value)
        for batch in batches:
            restore_ids(batch, "doc_id")
            batch[result] = [turn(codec, value) for value in batch[source]]
            yield batch if given == 2 else batch[["doc_id", result]]

    return rows.select(*id_columns("doc_id"), source).mapInPandas(run, schema)
