"""How long things stay open, counting those that have not closed yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions.expressions import SECONDS_PER_DAY, duration_seconds
from civicpulse.operators.changes import dedupe_copies


def closing_curve(
    df: DataFrame,
    cutoff: dt.datetime,
    group: str = "agency_name",
    opened: str = "created_date",
    closed: str = "closed_date",
    key: str = "unique_key",
) -> DataFrame:
    """``group, day, at_risk, closed, share_open``: the share still open after each number of whole days.

    This is the product-limit estimate. A request is watched until it closes or until ``cutoff``; ``at_risk``
    counts the requests watched for at least ``day`` days, ``closed`` those of them that close on that day. Only days with a
    closing have a row. Requests opened from ``cutoff`` on, or closed before they were opened, are left out;
    copies of a key count once.

    Requests are first counted per group and day, so the running sums and products only meet one row a day.
    """
    end = F.lit(cutoff).cast("timestamp_ntz")
    requests = dedupe_copies(df.select(key, group, opened, closed), key)
    used = requests.where((F.col(opened) < end) & (F.col(closed).isNull() | (F.col(closed) >= F.col(opened))))
    closes = F.coalesce(F.col(closed) < end, F.lit(False))
    seconds = duration_seconds(opened, F.when(closes, F.col(closed)).otherwise(end))
    days = used.groupBy(group, F.call_function("div", seconds, F.lit(SECONDS_PER_DAY)).cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("ended"), F.count_if(closes).alias("closed")
    )
    later = Window.partitionBy(group).orderBy(F.desc("day"))
    curve = days.withColumn("at_risk", F.sum("ended").over(later)).where("closed > 0")
    so_far = Window.partitionBy(group).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.product(1 - F.col("closed") / F.col("at_risk")).over(so_far)
    return curve.select(group, "day", "at_risk", "closed", share.alias("share_open"))
