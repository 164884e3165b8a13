"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from churnlens.llm.common import stored


def _to_least(edges: DataFrame, include_self: bool) -> DataFrame:
    """Link each neighbour of a node to the least node among them; edges run from ``a`` to ``b``."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = edges.join(least, "a").select(F.col("a").alias("node"), F.col("b").alias("a"), F.col("m").alias("b"))
    if include_self:
        moved = moved.drop("node").unionByName(least.select("a", F.col("m").alias("b")))
    else:
        moved = moved.where("a > node").drop("node")
    return moved.where("a <> b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """Map every linked node to the least node it can reach.

    ``links`` has the columns a and b in either order, repeats and self-links allowed. Returns
    (a, b): node and root, without the roots themselves. Each round takes the neighbours of
    every node to the least of them, first the larger ones, then the smaller ones; the number
    of rounds grows with the logarithm of the graph, whatever its shape. Nothing is collected.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stored(_to_least(stored(_to_least(both, include_self=False)), include_self=True))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
