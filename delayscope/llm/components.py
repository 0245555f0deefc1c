"""Connected components of an edge table, without gathering nodes or edges in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.llm.staging import settled


def _reattach(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect the neighbours of every node to the smallest node among them and the node itself.

    With ``larger_only`` only larger neighbours move, otherwise the node and its smaller ones.
    """
    both = edges if not larger_only else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Rows run from a node (a) to a neighbour (b).
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    seen = both.join(least, "a")
    if larger_only:
        moved = seen.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = seen.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has an edge.

    Alternates the large-star and small-star steps until the edges are stars,
    which takes about log n rounds.  Each round is written, so
    a lost executor repeats one round at most.  Nulls and loops are ignored.
    """
    pairs = settled(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "edges")
    mark = None
    while True:
        pairs = settled(_reattach(_reattach(pairs, larger_only=True), larger_only=False), "edges")
        # A sum of hashes tells two edge sets apart without comparing them row by row.
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
