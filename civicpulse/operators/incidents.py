"""Group repeated requests into incidents separated by quiet gaps.

Within one group (for example an address and a complaint type), rows ordered by time
form one incident until a row comes more than ``gap`` after the previous one.

A window ordered by time over each group would sort a hot group (a busy building)
in a single task. Instead rows are bucketed by calendar day first. When the gap is
at least one day, two rows of the same day can never be split, so an incident can
only start at the first row of a day, and only if the previous non-empty day of the
group ended more than ``gap`` earlier. The ordered window then runs over one row per
(group, day): its size is bounded by the days a group spans, not by its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions.expressions import longer_than

DAY_MICROS = 86_400_000_000


def group_incidents(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "created_date",
    gap_hours: float = 24.0,
    first_name: str = "first_created",
    last_name: str = "last_created",
    count_name: str = "requests",
) -> DataFrame:
    """One row per incident: ``keys``, first and last time, and its number of rows.

    Rows with a null time are ignored. ``gap_hours`` must be at least 24 (the bucket
    width); a smaller gap would need finer buckets.
    """
    if gap_hours < 24:
        raise ValueError("gap_hours must be at least 24")
    keys = list(keys)
    days = (
        df.where(F.col(ts).isNotNull())
        .groupBy(*keys, F.to_date(F.col(ts)).alias("_day"))
        .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n"))
    )
    by_day = Window.partitionBy(*keys).orderBy("_day")
    prev_last = F.lag("_last").over(by_day)
    starts = F.when(
        prev_last.isNull() | longer_than(prev_last, "_first", gap_hours), 1
    ).otherwise(0)
    numbered = days.withColumn("_start", starts).withColumn(
        "_incident", F.sum("_start").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "_incident").agg(
        F.min("_first").alias(first_name), F.max("_last").alias(last_name), F.sum("_n").alias(count_name)
    ).drop("_incident")
