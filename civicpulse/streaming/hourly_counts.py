"""Requests per agency name in hourly windows of creation time, counted by a stream.

No watermark is set: a request that arrives late, even after later hours, is still
counted in its own hour. The state therefore keeps one count per (hour, agency
name) seen, which grows with the calendar span, not with the number of rows. In
update mode each batch emits the new totals of the windows it touched; the latest
emitted total per window and agency is the count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicpulse.operators.changes import latest_per_key
from civicpulse.schema import REQUEST_SCHEMA
from civicpulse.streaming.batches import (
    compact_batches,
    file_stream,
    read_batches,
    start,
    stateful_session,
    write_batch,
)

_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType(), True),
        T.StructField("window_end", T.TimestampNTZType(), True),
        T.StructField("agency_name", T.StringType(), True),
        T.StructField("requests", T.LongType(), True),
    ]
)


def start_hourly_counts(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start counting requests from files under ``source`` into ``table_dir``."""
    rows = file_stream(stateful_session(spark), source, REQUEST_SCHEMA, max_files_per_trigger).select(
        "created_date", "agency_name"
    )
    counts = rows.groupBy(F.window("created_date", "1 hour").alias("w"), "agency_name").agg(
        F.count(F.lit(1)).alias("requests")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "agency_name", "requests"
        )
        write_batch(out, f"{table_dir}/batches", batch_id)

    return start(counts, handle, checkpoint, "update", available_now)


def _latest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["window_start", "agency_name"], ["batch_id"]).select(
        *_COUNT_SCHEMA.fieldNames(), "batch_id"
    )


def compact_hourly_counts(spark: SparkSession, table_dir: str) -> int:
    """Fold the emitted batches into one table; returns the last batch covered."""
    return compact_batches(spark, f"{table_dir}/batches", _COUNT_SCHEMA, _latest)


def read_hourly_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current count per (window_start, agency_name): the latest batch's total wins."""
    latest = _latest(read_batches(spark, f"{table_dir}/batches", _COUNT_SCHEMA))
    return latest.select("window_start", "window_end", "agency_name", "requests")
