"""Profiling: null counts, null shares, sparse columns, domain checks and value counts.

Each profile is one aggregation pass over the input; partial aggregation runs in the
scan's tasks, so only one small row per task crosses the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions import format_percent
from civicpulse.operators.reshape import melt


def _columns(df: DataFrame, cols: list[str] | None) -> list[str]:
    return list(cols) if cols is not None else list(df.columns)


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One wide row with the null count of every column, in one pass.

    Empty strings and NaN are values, not nulls. An empty input gives zeros.
    """
    cols = _columns(df, cols)
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def _null_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Long form of the null counts, with the row total: one row per column."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.col("_rows").alias("rows"), F.inline(entries))


def null_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``column_name, null_count, percentage`` for every column, most-null first.

    Ties keep column order. The percentage is null when the input is empty.
    """
    stats = _null_stats(df, _columns(df, cols))
    return (
        stats.select(
            "position",
            "column_name",
            "null_count",
            format_percent(F.try_divide(F.col("null_count"), F.col("rows"))).alias("percentage"),
        )
        .coalesce(1)
        .orderBy(F.col("null_count").desc(), F.col("position").asc())
        .select("column_name", "null_count", "percentage")
    )


def sparse_columns(
    df: DataFrame, max_fraction: float = 0.1, max_nulls: int | None = None, cols: list[str] | None = None
) -> DataFrame:
    """Rows of :func:`null_profile` whose null count is strictly above the limit.

    The limit is ``max_nulls`` if given, else ``max_fraction`` of the row count,
    compared exactly in decimal arithmetic so a column at exactly 10% is kept.
    """
    stats = _null_stats(df, _columns(df, cols))
    if max_nulls is not None:
        limit = F.lit(max_nulls)
    else:
        limit = F.col("rows").cast("decimal(38,0)") * F.lit(Decimal(str(max_fraction)))
    return (
        stats.where(F.col("null_count") > limit)
        .select(
            "position",
            "column_name",
            "null_count",
            format_percent(F.try_divide(F.col("null_count"), F.col("rows"))).alias("percentage"),
        )
        .coalesce(1)
        .orderBy(F.col("null_count").desc(), F.col("position").asc())
        .select("column_name", "null_count", "percentage")
    )


def sparse_column_names(
    df: DataFrame, max_fraction: float = 0.1, max_nulls: int | None = None, cols: list[str] | None = None
) -> list[str]:
    """Names of the sparse columns. Collects at most one short row per column."""
    return [r["column_name"] for r in sparse_columns(df, max_fraction, max_nulls, cols).collect()]


def domain_violations(df: DataFrame, col: str, allowed: list[str]) -> DataFrame:
    """One row: ``column_name, violation_count, null_count, percentage``.

    A violation is a non-null value outside ``allowed`` (exact, case-sensitive);
    nulls are counted apart. The percentage is violations over all rows.
    """
    c = F.col(col)
    return df.agg(
        F.count_if(c.isNotNull() & ~c.isin(allowed)).alias("violation_count"),
        F.count_if(c.isNull()).alias("null_count"),
        F.count(F.lit(1)).alias("_rows"),
    ).select(
        F.lit(col).alias("column_name"),
        "violation_count",
        "null_count",
        format_percent(F.try_divide(F.col("violation_count"), F.col("_rows"))).alias("percentage"),
    )


def value_profile(df: DataFrame, cols: list[str], k: int = 20) -> DataFrame:
    """The ``k`` most frequent values of each column, null included, as text.

    ``column_name, value, count``; among equal counts the smaller value comes first
    and null last. Values are counted with partial aggregation, and the per-column
    limit is a row-number filter that Spark applies before the final shuffle.
    """
    long = melt(df, cols, "column_name", "value", as_text=True)
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    return (
        counts.withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") <= k)
        .select("column_name", "value", "count")
    )
