"""Each text with the one that follows it in the order of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``; the last document is followed by the first.

    Documents without an id come first, and those with the same id are ordered by text. Null texts are
    empty. The table is cut into ranges of ids with about as many rows each; the first
    text of each range also follows the last one of the range before.
    """
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 20 * ranges)).first()[0] or []
    bounds = F.expr(f"array({', '.join(f'bigint({bound})' for bound in sorted(set(bounds)))})").cast("array<bigint>")
    part = F.size(F.filter(bounds, lambda bound: bound <= F.col("doc_id")))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), part.alias("part"))

    in_order = Window.partitionBy("part").orderBy("doc_id", "text")
    firsts = rows.withColumn("place", F.row_number().over(in_order)).where("place = 1")
    over_ranges = Window.orderBy("part")  # one row per range
    following = F.coalesce(F.lead("text").over(over_ranges), F.first("text").over(over_ranges))
    firsts = firsts.select("part", following.alias("following"))

    # The window has already brought each range together in order, as this join needs it.
    joined = rows.withColumn("next_text", F.lead("text").over(in_order)).join(firsts.hint("merge"), "part")
    return joined.select("doc_id", "text", F.coalesce("next_text", "following").alias("next_text"))
