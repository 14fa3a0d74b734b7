"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tasks import stage


def _downward(pairs: DataFrame) -> DataFrame:
    """Distinct edges, each from its larger to its smaller node."""
    return (pairs.select(F.greatest("node", "other").alias("node"),
                         F.least("node", "other").alias("other"))
            .filter("node <> other").distinct())


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself."""
    smallest = links.groupBy("node").agg(F.min("other").alias("low"))
    smallest = smallest.select("node", F.least("node", "low").alias("low"))
    joined = links.join(smallest, "node")
    if larger_only:
        return joined.filter("other > node").select(F.col("other").alias("node"),
                                                    F.col("low").alias("other"))
    return joined.select(F.explode(F.array("node", "other")).alias("node"),
                         F.col("low").alias("other"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(node, other)`` that isn't its component's root.

    The root is the smallest node. Large-star and small-star steps alternate until the edges no
    longer change, which takes a number of steps that is logarithmic in the number of nodes. Each
    step is two joins on the node; minima are combined before the shuffle and a node with very many
    edges is split by the adaptive skew join. No edges give an empty table.
    """
    current, before = stage(_downward(edges), "components"), None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before or not state[0]:
            return current.withColumnRenamed("other", "root")
        before = state
        both = current.union(current.select(F.col("other").alias("node"),
                                            F.col("node").alias("other")))
        large = _downward(_to_smallest(both, larger_only=True))
        current = stage(_downward(_to_smallest(large, larger_only=False)), "components")
