"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node
    that links reach from it.  Nodes without links to others are left out.

    Each round first ties all larger neighbours of a node to its smallest one,
    then does the same with the smaller neighbours, until every node is tied to
    its component's smallest.  Smallest neighbours come from partial aggregates,
    and every round is a checkpoint, so a lost executor costs one round.
    """
    a, b = F.col("a"), F.col("b")
    edges = materialize(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("low").alias("b"))
        large = large.where(a != b).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(b.alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = materialize(small.select("e.*").where(a != b).distinct())
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(a.alias("node"), b.alias("component")).unionByName(edges.select(b.alias("node"), b.alias("component")).distinct())
        before = after
