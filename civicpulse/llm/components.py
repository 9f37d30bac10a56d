"""Connected components of a table of links, without gathering the links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm import storage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected to) for links ``a``, ``b``.

    Every round points the larger neighbours of a node, then the node itself, at its smallest
    neighbour, until all nodes point straight at their component; the number of rounds grows
    with the logarithm of the longest path. A node with very many links costs one partial
    minimum per task and a join whose large partitions Spark may split.
    """
    edges = storage.written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.select("a", F.col("least").alias("b")).unionByName(
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
        )
        edges = storage.written(small.where("a <> b").distinct(), "links")
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
