"""Resolution-time statistics per group and per row.

Durations use :mod:`civicpulse.functions` so every report cuts timestamps to whole
seconds the same way and never depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions import day_units, days_from_units, duration_days, label_negative, rounded_ratio
from civicpulse.operators.grouping import attach_aggregates


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def with_duration_days(df: DataFrame, name: str = "days", start: str = "created_date", end: str = "closed_date") -> DataFrame:
    """Add the unrounded resolution time in days (null without both times, may be negative)."""
    return df.withColumn(name, duration_days(start, end))


def group_stats(df: DataFrame, keys: str | Sequence[str], value: str, prefix: str = "") -> DataFrame:
    """Per group: mean, max, min and sample standard deviation of ``value`` (nulls ignored),
    and the coefficient of variation (deviation over mean, null when the mean is 0)."""
    v = F.col(value)
    return (
        df.groupBy(*_keys(keys))
        .agg(
            F.avg(v).alias(f"{prefix}avg"),
            F.max(v).alias(f"{prefix}max"),
            F.min(v).alias(f"{prefix}min"),
            F.stddev_samp(v).alias(f"{prefix}stddev"),
        )
        .withColumn(f"{prefix}coefficient_var", F.try_divide(F.col(f"{prefix}stddev"), F.col(f"{prefix}avg")))
    )


def partition_stats(df: DataFrame, keys: str | Sequence[str], value: str, prefix: str = "group_") -> DataFrame:
    """Every row with its group's mean, max, min and sample standard deviation of ``value``.

    Groups are aggregated and joined back rather than computed with a window over all
    rows, so a hot group does not end up in a single task.
    """
    v = F.col(value)
    return attach_aggregates(
        df,
        keys,
        [
            F.avg(v).alias(f"{prefix}avg"),
            F.max(v).alias(f"{prefix}max"),
            F.min(v).alias(f"{prefix}min"),
            F.stddev_samp(v).alias(f"{prefix}stddev"),
        ],
    )


def rounded_resolution_stats(
    df: DataFrame,
    key: str,
    key_name: str | None = None,
    start: str = "created_date",
    end: str = "closed_date",
) -> DataFrame:
    """Resolution statistics in days rounded to four decimals, per ``key``.

    ``avg_time, max_time, min_time, stddev, coefficient_var``. Each duration is first
    rounded to 0.0001 day (in integers, half away from zero), then aggregated: the
    mean is rounded again, ``min_time`` is text (``Undefined`` when negative or
    missing) and the coefficient divides the rounded deviation by the rounded mean.
    """
    units = df.select(F.col(key).alias(key_name or key), day_units(start, end).alias("_u"))
    agg = units.groupBy(key_name or key).agg(
        F.avg("_u").alias("_avg_u"),
        F.max("_u").alias("_max_u"),
        F.min("_u").alias("_min_u"),
        F.stddev_samp("_u").alias("_sd_u"),
    )
    avg_time = days_from_units(F.round(F.col("_avg_u"), 0))
    stddev = F.round(F.col("_sd_u") / F.lit(10000.0), 4)
    return agg.select(
        key_name or key,
        avg_time.alias("avg_time"),
        days_from_units("_max_u").alias("max_time"),
        label_negative("_min_u").alias("min_time"),
        stddev.alias("stddev"),
        rounded_ratio(stddev, avg_time, 2).alias("coefficient_var"),
    )


def slowest(stats: DataFrame, key: str, k: int = 15, by: str = "avg_time") -> DataFrame:
    """The ``k`` groups with the largest ``by`` (nulls last, ties by key ascending)."""
    return stats.orderBy(F.col(by).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)


def days_column(start: str = "created_date", end: str = "closed_date") -> Column:
    """The unrounded duration in days as a column expression."""
    return duration_days(start, end)
