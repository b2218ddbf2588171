"""A trie of conversations by their openings, with totals over every subtree.

A node is a distinct sequence of first turns.  Totals are passed from children to
parents by time-forward processing: nodes are sorted in reverse level order, and
each puts its totals into a priority queue, from which its parent takes them when
its turn comes.  The trie is cut into shards, subtrees of a bounded number of
conversations, which are processed side by side; then the nodes above them are,
with the totals of the shards' roots.
"""

from __future__ import annotations

import os
import pickle
import tempfile
from collections.abc import Iterator
from hashlib import blake2b, sha256
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package

# Most conversations of a shard.  The nodes above the shards are cut likewise, into
# parts of at most this number squared, and so on.
SHARD = 5_000

# Totals that a queue holds in memory.
QUEUED = 200_000

ROOT = b""


class TotalsQueue:
    """Totals on their way to parents, the next parent's first; all beyond ``most`` wait on disk.

    They wait where Spark keeps what it spills itself.  Like that, they belong to
    the task: if its executor is lost, it is run again elsewhere.
    """

    def __init__(self, most: int = QUEUED):
        self.most = most
        self.heap: list[tuple] = []
        # The first of each sorted run on disk, with its file.
        self.runs: list[tuple] = []
        self.made = 0

    def push(self, place: tuple, totals: tuple) -> None:
        heappush(self.heap, (place, totals))
        if len(self.heap) > self.most:
            folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
            run = tempfile.TemporaryFile(dir=folder)
            while self.heap:
                pickle.dump(heappop(self.heap), run)
            run.seek(0)
            self.made += 1
            self._next(self.made, run)

    def _next(self, number: int, run) -> None:
        try:
            heappush(self.runs, (pickle.load(run), number, run))
        except EOFError:
            run.close()

    def take(self, place: tuple) -> Iterator[tuple]:
        """Remove and yield all totals sent to ``place``, which no other may precede."""
        while self.heap and self.heap[0][0] == place:
            yield heappop(self.heap)[1]
        while self.runs and self.runs[0][0][0] == place:
            (_, totals), number, run = heappop(self.runs)
            self._next(number, run)
            yield totals


def opening_paths(turns: DataFrame) -> DataFrame:
    """For each turn the node it leads to: conv_id, depth, node, parent, chars, and whether the conversation ends there.

    A node is named by a digest of its whole sequence.  Conversations are read
    turn by turn from a sorted partition, so their length doesn't matter.
    """
    ship_package(turns.sparkSession)

    def followed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "depth", "node", "parent", "chars", "ends"]
        last = None
        for batch in batches:
            rows = []
            for conv, role, text in zip(batch.conv_id, batch.role, batch.text, strict=True):
                same = last is not None and last[0] == conv
                if last is not None:
                    rows.append((*last, not same))
                depth, parent = (last[1], last[2]) if same else (0, ROOT)
                name, said = role.encode(), text.encode()
                node = blake2b(b"%s%d:%s%s" % (parent, len(name), name, said), digest_size=16).digest()
                last = (conv, depth + 1, node, parent, len(text))
            yield pd.DataFrame(rows, columns=columns)
        if last is not None:
            yield pd.DataFrame([(*last, True)], columns=columns)

    said = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))).where("conv_id is not null")
    ordered = said.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    return ordered.mapInPandas(followed, "conv_id long, depth long, node binary, parent binary, chars long, ends boolean")


def _pass_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each node's totals; nodes come deepest first, and only the roots of shards send nothing on."""
    queue = TotalsQueue()
    for batch in batches:
        rows = []
        for row in batch.itertuples(index=False):
            children, leaves, saved = row.children, row.leaves, row.saved
            for below in queue.take((-row.depth, row.node)):
                children, leaves, saved = children + 1, leaves + below[0], saved + below[1]
            leaves, saved = leaves or 1, saved + (row.n_convs - 1) * row.chars
            if row.node != row.shard:
                queue.push((1 - row.depth, row.parent), (leaves, saved))
            rows.append((row.node, row.parent, row.node == row.shard, children, leaves, saved))
        yield pd.DataFrame(rows, columns=["node", "parent", "top", "n_children", "n_leaves", "saved_tokens"])


def subtree_totals(nodes: DataFrame, paths: DataFrame, conversations: int, shard: int = SHARD) -> DataFrame:
    """(node, n_children, n_leaves, saved_tokens) for all ``nodes``, shard by shard and then above them."""
    done = None
    low, high = 0, shard
    while low < conversations:
        part = nodes.where((F.col("n_convs") > low) & (F.col("n_convs") <= high))
        # Each node lies below the shallowest node of this size on the path of any of its conversations.
        tops = paths.join(part.select("node"), "node").groupBy("conv_id").agg(F.min_by("node", "depth").alias("shard"))
        part = part.join(tops, "conv_id")
        if done is None:
            part = part.withColumns({name: F.lit(0).cast("long") for name in ("children", "leaves", "saved")})
        else:
            sent = done.where("top").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
            part = part.join(sent, "node", "left").fillna(0, ["children", "leaves", "saved"])
        ordered = part.repartition("shard").sortWithinPartitions(F.desc("depth"), "node")
        totals = ordered.select("node", "parent", "shard", "depth", "chars", "n_convs", "children", "leaves", "saved").mapInPandas(
            _pass_totals, "node binary, parent binary, top boolean, n_children long, n_leaves long, saved_tokens long"
        )
        totals = materialize(totals)
        done = totals if done is None else done.unionByName(totals)
        low, high = high, high * shard
    return done.drop("parent", "top")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest of each node's sorted conversations, joined by commas; only one id is held at a time."""
    node, digest = None, None
    for batch in batches:
        rows = []
        for at, conv in zip(batch.node, batch.conv_id, strict=True):
            if at == node:
                digest.update(b",%d" % conv)
            else:
                if node is not None:
                    rows.append((node, digest.hexdigest()))
                node, digest = at, sha256(b"%d" % conv)
        yield pd.DataFrame(rows, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame, shard: int = SHARD) -> DataFrame:
    """One row per distinct opening of ``turns`` (conv_id, turn, role, text), the empty one included.

    ``conversations`` (conv_id) also names those without turns.  conv_id is the
    smallest conversation with the opening, parent_conv_id that of the opening one
    turn shorter.  n_leaves counts openings in the subtree that nothing follows;
    saved_tokens adds up the characters that sharing each opening's last text saves
    there.  ends_sha256 tells which conversations end right there.

    Turns are ordered by turn (NULL first), then role and text; NULL texts and roles
    are empty, repeated rows are turns of their own, and rows without a conv_id belong
    to no conversation.  Without conversations there are no rows.
    """
    told = opening_paths(turns)
    every = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null")
    paths = materialize(told)
    starts = every.unionByName(paths.select("conv_id")).distinct().join(paths.where("depth = 1").select("conv_id", F.lit(False).alias("ends")), "conv_id", "left")
    root = starts.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("chars"), F.coalesce("ends", F.lit(True)).alias("ends"))
    paths = materialize(paths.unionByName(root))
    nodes = materialize(
        paths.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("chars").alias("chars"), F.count("*").alias("n_convs")
        )
    )
    most = nodes.agg(F.max("n_convs")).first()[0] or 0
    ends = paths.where("ends").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInPandas(_digests, "node binary, ends_sha256 string")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    rows = nodes.join(above, "parent", "left").join(ends, "node", "left")
    if most:
        rows = rows.join(subtree_totals(nodes, paths, most, shard), "node")
    else:
        rows = rows.withColumns({name: F.lit(0).cast("long") for name in ("n_children", "n_leaves", "saved_tokens")})
    return rows.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256")
    )
