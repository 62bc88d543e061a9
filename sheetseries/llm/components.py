"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link each end ``u`` and its ``v`` to the smallest ``v`` of ``u``."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.join(least, "u")


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it reaches: (node, component), from links (a, b).

    Two steps alternate until nothing changes: every node hands its larger neighbours to its smallest
    one, then its smaller ones.  Either keeps what is connected connected, and the links soon point
    straight at the smallest node.  Each round is a reliable checkpoint.  Links of a node with itself
    and repeated links do no harm; nodes without other links have no row.
    """
    edges = cut(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (_to_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.least("least", "u").alias("v"))).distinct()
        smaller = _to_smallest(larger)
        edges = cut(smaller.select("u", F.col("least").alias("v"))
                    .union(smaller.filter("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))).distinct())
