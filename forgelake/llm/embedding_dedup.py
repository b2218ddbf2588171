"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Rotations are learned on a bounded sample so that the signs of the rotated
vectors make balanced binary codes.  Every vector is indexed in many tables,
each by its own bits of these codes; near vectors share the bits of at least one
table.  Longer keys are shared less often, so larger inputs get more tables.

Only ids and codes travel into the tables.  Vectors whose codes are close to
another's there follow, once for each table where they first meet someone, and
are compared by cosine.  Crowded buckets are cut into blocks, and a task holds
two of them at a time; only counts and one link per vector leave it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from ..operators.components import connected_components

LEAST_COSINE = 0.93
SAMPLE_VECTORS = 10_000
TABLES = 24
# The share of pairs at exactly the least cosine that must meet in some table.
LEAST_RECALL = 0.95
BLOCK_VECTORS = 512
# One vector in so many is counted to find crowded buckets.
COUNTED = 16
# Crowded buckets are broadcast up to this many, and joined by a shuffle beyond.
BROADCAST_BUCKETS = 100_000
# Pairs of vectors compared at once.
PAIRS = 1 << 16

CELL = ["kind", "place", "span"]
# Stands for a missing vec_id among links, after all others.
NO_ID = (1 << 63) - 1


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 50, seed: int = 7) -> np.ndarray:
    """A projection (dimensions x bits) whose signs are balanced binary codes.

    Starts from the principal directions and alternates between the nearest
    codes and the rotation that brings the vectors closest to them.
    """
    _, _, directions = np.linalg.svd(sample, full_matrices=False)
    directions = directions[:bits].T
    reduced = sample @ directions
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((reduced.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
        rotation = (u @ v).T
    return directions @ rotation


def binary_codes(unit: np.ndarray, projections: list[np.ndarray]) -> np.ndarray:
    """The bits of each vector (rows) in all tables, packed into 64-bit words."""
    packed = np.packbits(unit @ np.hstack(projections) >= 0, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def keys_of(codes: np.ndarray, tables: int, key_bits: int) -> np.ndarray:
    """The key of each code (rows) in each table (columns)."""
    bits = np.unpackbits(codes.view(np.uint8), axis=1, count=tables * key_bits)
    return (bits.reshape(-1, tables, key_bits) @ (1 << np.arange(key_bits))).astype(np.int32)


def table_keys(unit: np.ndarray, projections: list[np.ndarray]) -> np.ndarray:
    """The key of each vector (rows) in each table (columns)."""
    return keys_of(binary_codes(unit, projections), len(projections), projections[0].shape[1])


def _partners(sample: np.ndarray, least: float) -> np.ndarray:
    """For each vector one at a cosine of ``least``, in the direction of another vector."""
    rng = np.random.default_rng(11)
    across = sample[rng.permutation(len(sample))] + 1e-3 * rng.standard_normal(sample.shape)
    across -= (across * sample).sum(axis=1, keepdims=True) * sample
    across /= np.maximum(np.linalg.norm(across, axis=1, keepdims=True), 1e-12)
    return least * sample + math.sqrt(1 - least**2) * across


def learn_tables(sample: np.ndarray, key_bits: int, tables: int = TABLES, least: float = LEAST_COSINE) -> list[np.ndarray]:
    """A projection (dimensions x key bits) for each table, ``tables`` or more.

    Tables are added until enough vectors of the sample meet their partners at a
    cosine of ``least``.
    """
    partners = _partners(sample, least)
    projections: list[np.ndarray] = []
    apart = np.ones(len(sample), dtype=bool)
    turn = 0
    while len(projections) < tables or apart.mean() > 1 - LEAST_RECALL:
        # Later rotations stay closer to their random starts, so that they differ.
        rotation = learn_rotation(sample, min(64, sample.shape[1]), max(50 - 5 * turn, 0), 7 + turn)
        parts = [rotation[:, at : at + key_bits] for at in range(0, rotation.shape[1] - key_bits + 1, key_bits)]
        apart &= (table_keys(sample, parts) != table_keys(partners, parts)).all(axis=1)
        projections += parts
        turn += 1
    return projections


def code_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bits differ between the codes in each row."""
    return np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)


def largest_distance(sample: np.ndarray, projections: list[np.ndarray], least: float = LEAST_COSINE) -> int:
    """The distance of codes that all but one in a thousand partners at a cosine of ``least`` keep to."""
    distances = code_distance(*(binary_codes(x, projections) for x in (sample, _partners(sample, least))))
    return int(np.quantile(distances, 0.999, method="higher"))


def _unit(vector: np.ndarray) -> np.ndarray:
    vector = np.asarray(vector, dtype=np.float64)
    vector = vector / np.abs(vector).max()
    return vector / np.linalg.norm(vector)


def _whole_cells(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Sorted rows cut between cells, and where the cell of each row ends."""

    def ends(rows: pd.DataFrame) -> np.ndarray:
        cells = rows[CELL].to_numpy()
        return np.append(np.flatnonzero((cells[1:] != cells[:-1]).any(axis=1)) + 1, len(rows))

    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(rows):
            stops = ends(rows)
            last = stops[-2] if len(stops) > 1 else 0
            held = rows.iloc[last:]
            if last:
                yield rows.iloc[:last], np.repeat(stops[:-1], np.diff(stops[:-1], prepend=0))
    if held is not None:
        yield held, np.full(len(held), len(held))


def _meetings(rows: pd.DataFrame, ends: np.ndarray, tables: int, key_bits: int, farthest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one cell with close codes that meet in no earlier table."""
    codes = np.frombuffer(b"".join(rows["codes"]), dtype=np.uint64).reshape(len(rows), -1)
    keys = keys_of(codes, tables, key_bits)
    table, block = rows["place"].to_numpy() >> 32, rows["block"].to_numpy()
    # Cells of two blocks compare only across them.
    across = (rows["span"].to_numpy() >> 32) != (rows["span"].to_numpy() & 0xFFFFFFFF)
    after = ends - np.arange(len(rows)) - 1
    total = np.cumsum(after)
    start = 0
    while start < len(rows):
        done = total[start] - after[start]
        stop = max(start + 1, int(np.searchsorted(total, done + PAIRS, side="right")))
        a = np.repeat(np.arange(start, stop), after[start:stop])
        b = a + 1 + np.arange(len(a)) - (total[a] - after[a] - done)
        near = (code_distance(codes[a], codes[b]) <= farthest) & (across[a] == (block[a] != block[b]))
        a, b = a[near], b[near]
        first = (keys[a] == keys[b]).argmax(axis=1) == table[a]
        yield a[first], b[first]
        start = stop


def _by_length(vectors: pd.Series) -> tuple[dict[int, np.ndarray], np.ndarray, np.ndarray]:
    """Unit vectors as one matrix for each length; the length of each, and its row there."""
    lengths = vectors.map(len).to_numpy()
    matrices, at = {}, np.zeros(len(vectors), dtype=np.int64)
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        matrices[length] = np.array([_unit(vector) for vector in vectors.iloc[own]])
        at[own] = np.arange(len(own))
    return matrices, lengths, at


def _cosines(matrices: dict[int, np.ndarray], lengths: np.ndarray, at: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of pairs, each of two vectors of the same length."""
    out = np.zeros(len(a))
    for length in np.unique(lengths[a]):
        pairs = np.flatnonzero(lengths[a] == length)
        out[pairs] = np.einsum("ij,ij->i", matrices[length][at[a[pairs]]], matrices[length][at[b[pairs]]])
    return out


def _spanning(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """One link for each linked vector, to the smallest that the links reach."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(ids))
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return pd.DataFrame({"a": ids, "n": 0, "b": ids[root]})


def near_duplicate_vectors(embeddings: DataFrame, least: float = LEAST_COSINE, sample: int = SAMPLE_VECTORS, tables: int = TABLES) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of (vec_id, embedding, label).

    Vectors of one label link at a cosine of ``least`` or more.  n_links counts
    the other rows a row links to, component_id is the smallest vec_id that
    links reach, and kept tells whether that is the row's own.  Rows whose label
    is NULL, or whose vector is NULL, zero, or holds NULL or non-finite numbers
    link with nothing.  Equal vectors are compared once.  Vectors of another
    length than most aren't comparable and link only with their own length.
    Rows that repeat a vec_id, or have none, are vectors like any other.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"), "label")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    comparable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    single = rows.where(~comparable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    good = rows.where(comparable)
    n, width = good.agg(F.count("*"), F.mode(F.size("vector"))).first()
    if not n:
        return single
    drawn = good.where(F.size("vector") == width).orderBy(F.xxhash64("vec_id", "vector")).limit(sample).select("vector").toPandas()
    vectors = np.array([_unit(vector) for vector in drawn.vector])
    # Keys grow with the logarithm of the rows, so that buckets don't.
    key_bits = min(31, *vectors.shape, max(4, int(np.log2(n)) - 2))
    projections = learn_tables(vectors, key_bits, tables, least)
    tables, farthest = len(projections), largest_distance(vectors, projections, least)

    # Equal vectors of a label share a digest, which stands for them in shuffles.
    good = good.withColumn("twin", F.unhex(F.md5(F.to_json(F.struct("label", "vector")))))
    kind = F.xxhash64("label", F.size("vector"))
    classes = good.groupBy("twin").agg(F.first(kind).alias("kind"), F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = np.zeros((len(batch), -(-tables * key_bits // 64)), dtype=np.uint64)
            usual = np.flatnonzero(batch["vector"].map(len) == width)
            if len(usual):
                codes[usual] = binary_codes(np.array([_unit(vector) for vector in batch["vector"].iloc[usual]]), projections)
            yield batch.assign(keys=list(keys_of(codes, tables, key_bits)), codes=[code.tobytes() for code in codes])

    numbered = classes.withColumn("node", F.monotonically_increasing_id())
    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in numbered.schema)
    coded = materialize(numbered.mapInPandas(encoded, f"{kinds}, keys array<int>, codes binary"))

    entries = coded.select("kind", "node", "codes", F.posexplode("keys").alias("table", "key"))
    entries = entries.select("kind", (F.shiftleft(F.col("table").cast("long"), 32) + F.col("key")).alias("place"), "node", "codes")
    # Crowded buckets are dealt out to blocks of bounded size.
    counted = entries.where(F.pmod(F.xxhash64("node"), F.lit(COUNTED)) == 0).groupBy("kind", "place").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") * COUNTED / BLOCK_VECTORS)
    crowded = materialize(counted.select("kind", "place", blocks.alias("blocks")).where("blocks > 1"))
    crowded = F.broadcast(crowded) if crowded.count() <= BROADCAST_BUCKETS else crowded
    placed = entries.join(crowded, ["kind", "place"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("place", "node"), "blocks"))
    spans = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.shiftleft(F.least("block", other), 32) + F.greatest("block", other))
    cells = placed.select("kind", "place", F.explode(spans).alias("span"), "block", "node", "codes")

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, ends in _whole_cells(batches):
            met = np.zeros(len(rows), dtype=bool)
            for a, b in _meetings(rows, ends, tables, key_bits, farthest):
                met[a] = met[b] = True
            yield rows.loc[met, [*CELL, "block", "node"]]

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, ends in _whole_cells(batches):
            nodes, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
            units = _by_length(rows["vector"])
            counts, out = np.zeros(len(rows), dtype=np.int64), []
            for a, b in _meetings(rows, ends, tables, key_bits, farthest):
                linked = _cosines(*units, a, b) >= least
                a, b = a[linked], b[linked]
                np.add.at(counts, a, copies[b])
                np.add.at(counts, b, copies[a])
                out.append(_spanning(nodes[a], nodes[b]))
            found = counts > 0
            links = pd.concat([pd.DataFrame({"a": nodes[found], "n": counts[found], "b": nodes[found]}), *out])
            known, at = np.unique(nodes, return_index=True)
            ids = rows["id"].to_numpy()[at]
            yield links.assign(**{f"{end}_id": ids[np.searchsorted(known, links[end])] for end in ("a", "b")})

    def by_cell(rows: DataFrame) -> DataFrame:
        return rows.repartition(*CELL).sortWithinPartitions(*CELL)

    near = by_cell(cells).mapInPandas(close, "kind long, place long, span long, block long, node long")
    followed = near.join(coded.select("node", F.coalesce("id", F.lit(NO_ID)).alias("id"), "copies", "vector", "codes"), "node")
    found = materialize(by_cell(followed).mapInPandas(compared, "a long, n long, b long, a_id long, b_id long"))

    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    # Named by vec_id first, a component's smallest member tells its id.
    components = connected_components(found.select(*(F.struct(F.col(f"{end}_id").alias("id"), F.col(end).alias("node")).alias(end) for end in ("a", "b"))))
    components = components.select("node.node", F.nullif("component.id", F.lit(NO_ID)).alias("component_id"))
    named = coded.select("node", "twin", "id", "copies").join(counts, "node", "left").join(components, "node", "left")
    named = named.select("twin", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    linked = good.select("vec_id", "twin").join(named, "twin")
    return linked.select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")).unionByName(single)
