"""Reshaping between wide and long layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt(
    df: DataFrame,
    cols: Sequence[str],
    name_col: str = "column_name",
    value_col: str = "value",
    ids: Sequence[str] = (),
    as_text: bool = False,
) -> DataFrame:
    """Wide to long: one row per input row and listed column, with ``ids`` kept.

    Spark's ``unpivot`` needs one value type; ``as_text`` casts the columns to strings
    first. The expansion happens inside the scan stage, so a following aggregation
    combines the long rows before any shuffle.
    """
    source = df.select(*ids, *[(F.col(c).cast("string") if as_text else F.col(c)).alias(c) for c in cols])
    return source.unpivot(list(ids), list(cols), name_col, value_col)
