"""Grouped counts, shares, top values and per-row group totals.

Every count here is a ``groupBy`` aggregate, which Spark splits into a partial
aggregate inside the scan tasks and a final one after the shuffle. A key holding a
third of all rows therefore sends one row per task, not a third of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions import format_percent



def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def row_total(df: DataFrame) -> Column:
    """The row count of ``df`` as a scalar subquery column, evaluated once per query."""
    return df.select(F.count(F.lit(1))).scalar()


def as_total(total: int | float | Column | DataFrame | None, df: DataFrame) -> Column:
    """A denominator column from a number, a column, a one-row DataFrame or ``df`` itself."""
    if total is None:
        return row_total(df)
    if isinstance(total, DataFrame):
        return total.scalar()
    if isinstance(total, Column):
        return total
    return F.lit(total)


def group_count(df: DataFrame, keys: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key combination; a null key is a group of its own."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(name))


def share_of_total(
    df: DataFrame,
    keys: str | Sequence[str],
    total: int | float | Column | DataFrame | None = None,
    count_name: str = "count_service_requests",
    percent_name: str = "percentage",
) -> DataFrame:
    """Rows per group with the group's share of ``total`` as a percent string.

    ``total`` defaults to the row count of ``df`` itself. Unordered; see :func:`sorted_small`.
    """
    keys = _keys(keys)
    denominator = as_total(total, df)
    return group_count(df, keys, count_name).select(
        *keys, count_name, format_percent(F.col(count_name) / denominator).alias(percent_name)
    )


def sorted_small(df: DataFrame, *order: Column | str) -> DataFrame:
    """Order a result known to be small (a report of bounded size) in a single task.

    A global sort would add a range-partitioning shuffle and a sampling job that
    re-reads its input; for a bounded result, one partition is cheaper. Only the final
    rows go to that task: everything before stays parallel.
    """
    return df.repartition(1).sortWithinPartitions(*order)


def top_values(df: DataFrame, col: str, k: int, count_name: str = "count", drop_nulls: bool = False) -> DataFrame:
    """The ``k`` most frequent values of ``col`` with their counts.

    Among equal counts the smaller value comes first and null last, so the result is
    exactly ``min(k, distinct values)`` rows. Spark runs the sort-and-limit as a
    distributed top-k (``TakeOrderedAndProject``).
    """
    if drop_nulls:
        df = df.where(F.col(col).isNotNull())
    return (
        group_count(df, col, count_name)
        .orderBy(F.col(count_name).desc(), F.col(col).asc_nulls_last())
        .limit(k)
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null, keeping one copy of each key column."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def attach_aggregates(
    df: DataFrame, keys: str | Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Add group aggregates (count, mean, ...) of each row's group to every row.

    Instead of a window over all rows, which would put a hot key's rows in one task,
    the groups are aggregated first (partial aggregation absorbs skew) and joined
    back. Spark picks the join from the measured size of the groups; null keys match.
    """
    keys = _keys(keys)
    groups = df.groupBy(*keys).agg(*aggregates)
    return null_safe_join(df, groups, keys, "left")


def partition_count(
    df: DataFrame, keys: str | Sequence[str], name: str = "count"
) -> DataFrame:
    """Every row with the size of its group."""
    return attach_aggregates(df, keys, [F.count(F.lit(1)).alias(name)])


def share_in_parent(
    df: DataFrame,
    parent: str | Sequence[str],
    child: str | Sequence[str],
    parent_count: str = "parent_count",
    child_count: str = "child_count",
    percent_name: str | None = "percentage",
) -> DataFrame:
    """Counts of (parent, child) pairs with their parent's count and the pair's share of it.

    Pairs are aggregated first; the parent total is then a window sum over the
    aggregated pairs, so the window sees one row per pair, not one per input row,
    and null parents keep their totals.
    """
    parent, child = _keys(parent), _keys(child)
    pairs = group_count(df, parent + child, child_count)
    out = pairs.withColumn(parent_count, F.sum(child_count).over(Window.partitionBy(*parent)))
    cols = [*parent, *child, parent_count, child_count]
    if percent_name:
        out = out.withColumn(percent_name, format_percent(F.col(child_count) / F.col(parent_count)))
        cols.append(percent_name)
    return out.select(*cols)
