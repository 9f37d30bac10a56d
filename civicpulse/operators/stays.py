"""How long keyed things stay in one state, from a feed of their changes.

A *stay* is an unbroken run of changes that set the same status. Finding runs needs the changes of a key in
order, which a plain window would sort in one task. A few keys may hold very many changes, so the changes
of such a key are cut into parts by time, of about ``rows_per_part`` changes each. Runs are found
within the parts; what the parts need to know of their neighbours (the last status before, the next
stay after, the number of stays so far) comes from one row per part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions import duration_days
from civicpulse.workspace import keep_table


def _in_parts(changes: DataFrame, rows_per_part: int) -> DataFrame:
    """``changes`` with ``part``: 0, or for keys with more than ``rows_per_part`` changes a number that rises with time."""
    counts = changes.groupBy("unique_key").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.agg(F.max("n")).first()[0] or 0
    n_parts = -(-largest // rows_per_part)
    if n_parts < 2:
        return changes.withColumn("part", F.lit(0))
    large = changes.join(counts.where(F.col("n") > rows_per_part), "unique_key", "left_semi")
    shares = F.array(*[F.lit(k / n_parts) for k in range(1, n_parts)])
    bounds = large.groupBy("unique_key").agg(F.percentile_approx("change_ts", shares, 100 * n_parts).alias("bounds"))
    # Changes of one moment stay together, as the bounds are times.
    part = F.size(F.filter("bounds", lambda bound: bound < F.col("change_ts")))
    return changes.join(bounds, "unique_key", "left").withColumn("part", F.coalesce(part, F.lit(0))).drop("bounds")


def status_stays(changes: DataFrame, rows_per_part: int = 1_000_000) -> DataFrame:
    """``unique_key, position, status, entered_at, left_at, days_in_status``: every stay of every key in the feed.

    The changes of a key are ordered by ``change_ts``, then ``change_id``; repeated deliveries of a change count
    once. A delete ends the current stay and begins none; after it the same status begins a new stay. Null is a
    status like any other. ``position`` counts from 1; ``left_at`` and ``days_in_status`` are null for a
    stay that has not ended.
    """
    deleted = F.col("op") == "delete"
    feed = changes.select("change_id", "unique_key", "change_ts", "op", "status").dropDuplicates(["change_id"])
    state = F.struct(deleted.alias("deleted"), F.when(~deleted, F.col("status")).alias("status"))
    feed = keep_table(_in_parts(feed.select("unique_key", "change_ts", "change_id", state.alias("state")), rows_per_part), "changes")

    part = ["unique_key", "part"]
    in_order = Window.partitionBy(*part).orderBy("change_ts", "change_id")
    by_part = Window.partitionBy("unique_key").orderBy("part")
    parted = feed.join(feed.where("part > 0").select("unique_key").distinct(), "unique_key", "left_semi")
    ends = parted.groupBy(*part).agg(F.max_by("state", F.struct("change_ts", "change_id")).alias("state"))
    before = ends.select(*part, F.lag("state").over(by_part).alias("state_before"))

    rows = feed.join(before, part, "left").withColumn("previous", F.coalesce(F.lag("state").over(in_order), "state_before"))
    starts = keep_table(rows.where(~F.col("previous").eqNullSafe(F.col("state"))).drop("previous", "state_before"), "stays")

    one = F.when(~F.col("state.deleted"), 1).otherwise(0)
    parted = starts.join(starts.where("part > 0").select("unique_key").distinct(), "unique_key", "left_semi")
    sums = parted.groupBy(*part).agg(F.min("change_ts").alias("first"), F.sum(one).alias("stays"))
    around = sums.select(
        *part,
        F.lead("first").over(by_part).alias("next_first"),
        F.sum("stays").over(by_part.rowsBetween(Window.unboundedPreceding, -1)).alias("stays_before"),
    )
    so_far = F.sum(one).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stays = starts.join(around, part, "left").select(
        "unique_key",
        (F.coalesce("stays_before", F.lit(0)) + so_far).cast("int").alias("position"),
        "state",
        F.col("change_ts").alias("entered_at"),
        F.coalesce(F.lead("change_ts").over(in_order), "next_first").alias("left_at"),
    )
    return stays.where("not state.deleted").select(
        "unique_key",
        "position",
        "state.status",
        "entered_at",
        "left_at",
        duration_days("entered_at", "left_at").alias("days_in_status"),
    )
