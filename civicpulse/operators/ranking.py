"""Dense ranks, top-n per group and nested top-n, computed on aggregated rows.

A global rank over a whole table would pass every row through one task. Here ranks
are taken over *distinct values* of an aggregate (for counts there are at most about
``sqrt(2 * rows)`` of them), and per-group ranks over aggregated rows, where Spark
applies the rank limit inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def dense_rank_desc(df: DataFrame, by: str, name: str = "rank") -> DataFrame:
    """Add the dense rank of ``by``, largest first; equal values share a rank, no gaps.

    The distinct values are ranked on their own and joined back, so the single
    ordered window only sees distinct values.
    """
    values = df.select(by).distinct().where(F.col(by).isNotNull())
    ranked = values.withColumn(name, F.dense_rank().over(Window.orderBy(F.col(by).desc())))
    return df.join(ranked, by, "left")


def top_distinct_values(df: DataFrame, by: str, k: int) -> DataFrame:
    """The ``k`` largest distinct values of ``by``: at most ``k`` rows, safe to broadcast."""
    return df.select(by).where(F.col(by).isNotNull()).distinct().orderBy(F.col(by).desc()).limit(k)


def keep_top_dense(df: DataFrame, by: str, k: int) -> DataFrame:
    """Rows whose ``by`` has dense rank at most ``k`` over the whole frame."""
    return df.join(F.broadcast(top_distinct_values(df, by, k)), by, "left_semi")


def rank_within(
    df: DataFrame, group: str | Sequence[str], by: str, name: str = "rank", dense: bool = True
) -> DataFrame:
    """Add the rank of ``by`` (largest first) within each group; dense by default."""
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(name, fn.over(Window.partitionBy(*_keys(group)).orderBy(F.col(by).desc())))


def top_per_group(df: DataFrame, group: str | Sequence[str], by: str, n: int, rank_name: str | None = None) -> DataFrame:
    """Rows whose ``by`` is among the ``n`` largest distinct values of their group (ties kept)."""
    name = rank_name or "_rank"
    out = rank_within(df, group, by, name).where(F.col(name) <= n)
    return out if rank_name else out.drop(name)


def top_rows_per_group(
    df: DataFrame, group: str | Sequence[str], order: Sequence, n: int
) -> DataFrame:
    """Exactly the first ``n`` rows of each group under ``order`` (ties cut by the order)."""
    w = Window.partitionBy(*_keys(group)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def group_mode(df: DataFrame, group: str | Sequence[str], by: str) -> DataFrame:
    """Rows whose ``by`` equals the maximum of their group: the mode, with all ties."""
    w = Window.partitionBy(*_keys(group))
    return df.withColumn("_max", F.max(by).over(w)).where(F.col(by) == F.col("_max")).drop("_max")


def nested_top(
    pairs: DataFrame,
    parent: str | Sequence[str],
    parent_count: str,
    child_count: str,
    k: int,
    n: int,
) -> DataFrame:
    """Keep parents whose count has dense rank at most ``k``, then within each the rows
    whose child count has dense rank at most ``n``. Input rows are aggregated pairs."""
    kept = keep_top_dense(pairs, parent_count, k)
    return top_per_group(kept, parent, child_count, n)
