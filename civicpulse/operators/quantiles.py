"""Approximate and exact per-group quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    count_name: str | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group, approximate quantiles of ``value`` (nulls ignored) and optionally the count.

    ``percentile_approx`` keeps a mergeable sketch per group, so it aggregates
    partially in the map tasks; the rank error is at most ``1 / accuracy`` of the group.
    """
    probs = list(quantiles.values())
    aggs = [F.percentile_approx(F.col(value), probs, accuracy).alias("_q")]
    if count_name:
        aggs.append(F.count(F.col(value)).alias(count_name))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(
        *keys,
        *([count_name] if count_name else []),
        *[F.element_at("_q", i + 1).alias(name) for i, name in enumerate(quantiles)],
    )


def lower_median(
    df: DataFrame, keys: Sequence[str], value: str, name: str = "median", bucket_width: float = 1.0
) -> DataFrame:
    """Exact lower median per group: the smallest ``v`` with at least half the values <= ``v``.

    Selection in two levels, so no task ever orders a whole group:

    1. Count values per (group, bucket), ``bucket = floor(value / bucket_width)``, and
       find the bucket holding rank ``ceil(n / 2)`` with a running sum over the
       buckets of each group (one row per occupied bucket).
    2. Only values inside that bucket are counted per distinct value and ranked.

    For durations in days made from whole seconds, a one-day bucket holds at most
    86,400 distinct values, whatever the size of the group.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull()).select(
        *keys, F.col(value).alias("_v"), F.floor(F.col(value) / F.lit(bucket_width)).alias("_b")
    )
    buckets = rows.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    in_group = Window.partitionBy(*keys)
    running = in_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = buckets.select(
        *keys,
        "_b",
        "_c",
        (F.sum("_c").over(running) - F.col("_c")).alias("_before"),
        F.sum("_c").over(in_group).alias("_n"),
    )
    target = F.ceil(F.col("_n") / F.lit(2))
    chosen = located.where((F.col("_before") < target) & (F.col("_before") + F.col("_c") >= target)).select(
        *keys, "_b", (target - F.col("_before")).alias("_rank")
    )
    inside = rows.join(chosen, [*[rows[k].eqNullSafe(chosen[k]) for k in keys], rows["_b"] == chosen["_b"]], "left_semi")
    counted = inside.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    counted = counted.join(chosen.drop("_b"), [counted[k].eqNullSafe(chosen[k]) for k in keys]).select(
        *[counted[k] for k in keys], "_v", "_c", "_rank"
    )
    within = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.select(*keys, "_v", "_rank", F.sum("_c").over(within).alias("_cum"))
    return ranked.where(F.col("_cum") >= F.col("_rank")).groupBy(*keys).agg(F.min("_v").alias(name))
