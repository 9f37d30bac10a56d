"""Connected components of a table of links, without gathering the links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.workspace import keep_table


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """``node`` and ``smallest``, the smallest of the node and its neighbours, for pairs ``node``, ``other``."""
    return pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for links ``a``, ``b``: the smallest node that each linked node can reach.

    Each round does two steps: the larger neighbours of a node are linked to its smallest neighbour
    instead, then the node and its smaller neighbours are linked to the smallest of them. Once a round changes
    nothing, every node is linked to its component alone. The number of rounds grows with the logarithm of the
    longest path. A node with very many links costs one partial minimum per task, and a join whose large
    partitions Spark may split. Links with a null end and links of a node to itself are ignored.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    edges = keep_table(edges.distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = both.where("other > node").join(_to_smallest(both), "node")
        larger = larger.where("other <> smallest").select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct()
        smaller = larger.join(_to_smallest(larger), "node")
        edges = smaller.select(F.explode(F.array("node", "other")).alias("node"), F.col("smallest").alias("other"))
        edges = keep_table(edges.where("node <> other").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    linked = edges.withColumnRenamed("other", "component")
    return linked.unionByName(linked.select(F.col("component").alias("node"), "component").distinct())
