"""Open requests, with their age set against the time that similar ones took to close."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions.expressions import SECONDS_PER_DAY, duration_seconds


def open_worklist(requests: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``unique_key, agency_name, complaint_type, age_days, days_overdue, compared, share_sooner`` per open request.

    A request is open if it was created before ``cutoff`` and not closed by then. It is compared with the
    requests of its agency name and complaint type that were closed before ``cutoff``: ``share_sooner`` of them took
    less time than its age. ``days_overdue`` is null if it was not due before ``cutoff``.

    No task sorts the requests of a whole group: they are first counted per group and number of seconds. The counts are
    added up over days, then over the seconds of each day.
    """
    end = F.lit(cutoff).cast("timestamp_ntz")
    closes = F.coalesce(F.col("closed_date") < end, F.lit(False))
    seconds = duration_seconds("created_date", F.when(closes, F.col("closed_date")).otherwise(end))
    due = F.when(F.col("due_date") < end, duration_seconds("due_date", end) / float(SECONDS_PER_DAY))
    # A struct as the key, as two structs are equal if their nulls are at the same places.
    rows = requests.where(F.col("created_date") < end).select(
        "unique_key", F.struct("agency_name", "complaint_type").alias("topic"), closes.alias("closes"), seconds.alias("seconds"), due.alias("due")
    )
    day = F.floor(F.col("seconds") / SECONDS_PER_DAY).alias("day")
    counts = rows.where("seconds >= 0").groupBy("topic", day, "seconds").agg(
        F.count_if("closes").alias("closed"), F.count_if(~F.col("closes")).alias("open")
    )
    days = counts.groupBy("topic", "day").agg(F.sum("closed").alias("closed"))
    by_topic = Window.partitionBy("topic")
    before = Window.unboundedPreceding, -1
    days = days.select(
        "topic",
        "day",
        F.sum("closed").over(by_topic).alias("compared"),
        F.coalesce(F.sum("closed").over(by_topic.orderBy("day").rowsBetween(*before)), F.lit(0)).alias("days_before"),
    )
    same_day = Window.partitionBy("topic", "day").orderBy("seconds").rowsBetween(*before)
    ages = counts.withColumn("sooner", F.coalesce(F.sum("closed").over(same_day), F.lit(0))).where("open > 0")
    ages = ages.join(days, ["topic", "day"]).select(
        "topic", "seconds", "compared", F.try_divide(F.col("days_before") + F.col("sooner"), "compared").alias("share_sooner")
    )
    return rows.where("not closes").join(ages, ["topic", "seconds"]).select(
        "unique_key",
        "topic.*",
        (F.col("seconds") / float(SECONDS_PER_DAY)).alias("age_days"),
        F.col("due").alias("days_overdue"),
        "compared",
        "share_sooner",
    )
