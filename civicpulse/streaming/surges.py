"""Days on which a borough reports far more of one complaint type than usual, found by a stream.

The stream counts requests per complaint type, borough and day. Its state holds the request keys seen, so that copies
count once whenever they arrive, and one count per group and day. Every batch emits the new totals of the days it
touched. What is usual is worked out when the result is read, from the latest totals: a late request so corrects its
own day and the days after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicpulse.operators.changes import latest_per_key
from civicpulse.schema import REQUEST_SCHEMA
from civicpulse.streaming.batches import compact_batches, file_stream, read_batches, start, stateful_session, write_batch

DAYS_BEFORE = 28
MIN_REQUESTS = 5
TIMES_USUAL = 3
RECORDS_BEGIN = dt.date(2010, 1, 1)

_GROUP = ["complaint_type", "borough", "day"]
_SCHEMA = T.StructType(
    [
        T.StructField("complaint_type", T.StringType(), True),
        T.StructField("borough", T.StringType(), True),
        T.StructField("day", T.DateType(), True),
        T.StructField("requests", T.LongType(), True),
    ]
)


def start_daily_counts(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start counting requests from files under ``source`` into ``table_dir``."""
    rows = file_stream(stateful_session(spark), source, REQUEST_SCHEMA, max_files_per_trigger)
    rows = rows.where(F.col("complaint_type").isNotNull()).select(
        "unique_key", "complaint_type", "borough", F.to_date("created_date").alias("day")
    )
    counts = rows.dropDuplicates(["unique_key"]).groupBy(*_GROUP).agg(F.count(F.lit(1)).alias("requests"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{table_dir}/batches", batch_id)

    return start(counts, handle, checkpoint, "update", available_now)


def _latest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, _GROUP, ["batch_id"]).select(*_SCHEMA.fieldNames(), "batch_id")


def compact_daily_counts(spark: SparkSession, table_dir: str) -> int:
    """Fold the emitted batches into one table; returns the last batch covered."""
    return compact_batches(spark, f"{table_dir}/batches", _SCHEMA, _latest)


def read_surges(spark: SparkSession, table_dir: str) -> DataFrame:
    """``complaint_type, borough, day, requests, usual, surge`` for every day with a request.

    ``usual`` is the mean number a day over the :data:`DAYS_BEFORE` days before, those without requests included. Both
    are null for days with fewer days of records before them.
    """
    counts = _latest(read_batches(spark, f"{table_dir}/batches", _SCHEMA))
    days = Window.partitionBy("complaint_type", "borough").orderBy(F.unix_date("day")).rangeBetween(-DAYS_BEFORE, -1)
    before = F.coalesce(F.sum("requests").over(days), F.lit(0))
    counts = counts.withColumn("before", F.when(F.col("day") >= F.lit(RECORDS_BEGIN + dt.timedelta(DAYS_BEFORE)), before))
    surge = (F.col("requests") >= MIN_REQUESTS) & (F.col("requests") * DAYS_BEFORE >= F.col("before") * TIMES_USUAL)
    surge = F.when(F.col("before").isNotNull(), surge)
    return counts.select(*_GROUP, "requests", (F.col("before") / DAYS_BEFORE).alias("usual"), surge.alias("surge"))
