"""Cleaning: drop sparse columns, fill missing strings, keep valid rows.

Row filters come first in every plan so that Spark pushes them into the Parquet scan;
a filter written after ``na.fill`` on the same column could not be pushed down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.operators.profiling import sparse_column_names
from civicpulse.schema import SPARSE_FRACTION, UNSPECIFIED, VALID_CHANNELS


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Remove the listed columns; the others keep their order."""
    return df.drop(*names)


def fill_strings(df: DataFrame, value: str = UNSPECIFIED, cols: list[str] | None = None) -> DataFrame:
    """Replace nulls in string columns (all, or ``cols``) by ``value``.

    Other types keep their nulls and empty strings stay empty.
    """
    return df.na.fill(value, cols) if cols is not None else df.na.fill(value)


def in_domain(col: str, allowed: list[str]) -> Column:
    """True where ``col`` is exactly one of ``allowed``; null where it is null."""
    return F.col(col).isin(allowed)


def keep_domain(df: DataFrame, col: str, allowed: list[str]) -> DataFrame:
    """Keep rows whose ``col`` is one of ``allowed``; nulls are removed."""
    return df.where(in_domain(col, allowed))


def exclude_sentinel(df: DataFrame, cols: list[str], sentinel: str = UNSPECIFIED) -> DataFrame:
    """Keep rows where every listed column is non-null and differs from ``sentinel``."""
    cond = None
    for c in cols:
        term = F.col(c) != F.lit(sentinel)
        cond = term if cond is None else cond & term
    return df.where(cond)


def exclude_containing(df: DataFrame, col: str, text: str) -> DataFrame:
    """Drop rows whose ``col`` contains ``text`` (case-sensitive); nulls are dropped too."""
    return df.where(~F.col(col).contains(text))


def drop_sparse(
    df: DataFrame, max_fraction: float = SPARSE_FRACTION, max_nulls: int | None = None
) -> tuple[DataFrame, list[str]]:
    """Drop columns whose null count is strictly above the limit; returns the names too."""
    names = sparse_column_names(df, max_fraction, max_nulls)
    return df.drop(*names), names


def clean_requests(
    raw: DataFrame,
    max_fraction: float = SPARSE_FRACTION,
    max_nulls: int | None = None,
    channel_col: str = "open_data_channel_type",
    channels: list[str] = VALID_CHANNELS,
    fill_value: str = UNSPECIFIED,
) -> tuple[DataFrame, list[str]]:
    """Clean a raw request table; returns ``(cleaned, dropped_column_names)``.

    1. Profile nulls on the raw input, before any row is removed (one pass, one small
       row per column returned to the driver) and pick the sparse columns.
    2. Keep rows whose channel is valid. Done before the fill so it reaches the scan;
       the result is the same because the fill value is not a valid channel.
    3. Drop the sparse columns and fill the remaining null strings.

    Raises ``ValueError`` if the channel column itself would be dropped.
    """
    dropped = sparse_column_names(raw, max_fraction, max_nulls)
    if channel_col in dropped:
        raise ValueError(f"column {channel_col!r} is over the null limit; cleaning cannot filter channels")
    if fill_value in channels:
        raise ValueError("the fill value must not be a valid channel")
    kept = keep_domain(raw, channel_col, channels).drop(*dropped)
    return fill_strings(kept, fill_value), dropped
