"""Near-duplicate documents by SimHash, found with deletion-variant signatures.

A fingerprint's bit is set if it is set in over half of the text's shingle
hashes.  Two fingerprints that differ in at most ``distance`` bits, cut into
fewer segments than that, agree on one segment but for one bit at most.  So each
segment is indexed as it is, and once for each bit with that bit wiped out;
equal signatures give the candidates, whose whole fingerprints are compared.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from ..operators.components import connected_components

SHINGLE_WORDS = 3
MOST_BITS = 2


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer; 0 without words.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case.  Shingles are hashed by XXH64 with seed 42; repeats count each time.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - shingle_words + 1, 1)
    shingles = map(joined.__getitem__, map(slice, starts[:n].tolist(), ends[-n:].tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), dtype="<u8", count=n)
    bits = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at : at + (1 << 16)]
        bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every whole text."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return docs.select("doc_id", simhash(F.col("text")).alias("fingerprint"))


def _signatures(bits: Column, segment: int, width: int) -> Column:
    """Index rows (signature, side) of one segment: the segment as it is, on both
    sides, and with each bit wiped out, on the side that the bit tells.

    A signature packs the segment's number, the wiped bit and the remaining bits.
    """

    def row(wiped: Column, rest: Column, side: Column) -> Column:
        packed = F.xxhash64(rest, wiped, F.lit(segment)) if width > 32 else rest + F.shiftleft((wiped + 1 + 64 * segment).cast("long"), 32)
        return F.struct(packed.alias("signature"), side.alias("side"))

    def without(bit: Column) -> Column:
        mask = F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
        return row(bit, bits.bitwiseAND(mask), F.getbit(bits, bit).cast("int"))

    whole = F.array(*(row(F.lit(-1), bits, F.lit(side)) for side in (0, 1)))
    return F.concat(whole, F.transform(F.sequence(F.lit(0), F.lit(width - 1)), without))


def near_pairs(classes: DataFrame, distance: int = MOST_BITS) -> DataFrame:
    """Pairs (a, b) of doc_ids whose fingerprints differ in 1 to ``distance`` bits.

    ``classes`` holds each fingerprint once, with one doc_id.  A signature with
    a wiped bit only meets the other side, where that bit differs, so a pair is
    a candidate at most twice per segment.
    """
    # Segments of which one must differ by at most one bit.
    segments = next(n for n in (1, 2, 4, 8, 16, 32) if distance < 2 * n)
    width = 64 // segments
    mask = F.lit((1 << width) - 1 if width < 64 else -1).cast("long")
    parts = [F.shiftrightunsigned("fingerprint", s * width).bitwiseAND(mask) for s in range(segments)]
    signatures = F.concat(*(_signatures(part, s, width) for s, part in enumerate(parts)))
    # Only signatures and fingerprints are shuffled.
    index = classes.select("fingerprint", F.inline(signatures))
    left = index.where("side = 0").select("signature", F.col("fingerprint").alias("x"))
    right = index.where("side = 1").select("signature", F.col("fingerprint").alias("y"))
    near = (F.col("x") != F.col("y")) & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= distance)
    # Written before ids are looked up, so that Spark plans the two steps apart.
    pairs = materialize(left.join(right, "signature").where(near).select("x", "y"))
    pairs = pairs.join(classes.select(F.col("fingerprint").alias("x"), F.col("doc_id").alias("a")), "x")
    pairs = pairs.join(classes.select(F.col("fingerprint").alias("y"), F.col("doc_id").alias("b")), "y")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MOST_BITS) -> DataFrame:
    """(doc_id, fingerprint long, component_id) of every document.

    Documents link if their fingerprints differ in ``distance`` bits or fewer;
    component_id is the smallest doc_id that links reach.  NULL, empty and
    white-space texts have fingerprint 0 and link like any other.  Repeated
    doc_ids keep their rows; other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    components = connected_components(near_pairs(classes, distance))
    named = classes.join(components, classes.doc_id == components.node, "left").select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
