"""Current state of every changed request, kept from the change feed by a stream.

The stream aggregates the feed by ``unique_key`` with ``max`` over
``(change_ts, change_id, ...)``: the state holds one row per key, a change counts by
its ``change_ts`` whenever it arrives, and a repeated delivery cannot change a max.
In update mode each micro-batch emits the keys it touched with their current
latest change. Readers keep the latest emitted change per key and drop keys whose
latest change is a delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicpulse.operators.changes import latest_per_key
from civicpulse.schema import UPDATE_SCHEMA
from civicpulse.streaming.batches import (
    compact_batches,
    file_stream,
    read_batches,
    start,
    stateful_session,
    write_batch,
)

STATE_COLUMNS = [
    "change_id",
    "change_ts",
    "op",
    "status",
    "closed_date",
    "resolution_description",
    "resolution_action_updated_date",
]

_STATE_SCHEMA = T.StructType(
    [T.StructField("unique_key", T.StringType(), True)] + [UPDATE_SCHEMA[c] for c in STATE_COLUMNS]
)


def start_latest_state(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream from change files under ``source`` into ``table_dir``."""
    changes = file_stream(stateful_session(spark), source, UPDATE_SCHEMA, max_files_per_trigger)
    packed = F.struct(*[F.col(c) for c in ["change_ts", "change_id", "op", *STATE_COLUMNS[3:]]])
    state = changes.groupBy("unique_key").agg(F.max(packed).alias("_latest"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("unique_key", *[F.col(f"_latest.{c}").alias(c) for c in STATE_COLUMNS])
        write_batch(rows, f"{table_dir}/batches", batch_id)

    return start(state, handle, checkpoint, "update", available_now)


def _latest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, "unique_key", ["change_ts", "change_id"]).select(*_STATE_SCHEMA.fieldNames(), "batch_id")


def compact_latest_state(spark: SparkSession, table_dir: str) -> int:
    """Fold the emitted batches into one table; returns the last batch covered."""
    return compact_batches(spark, f"{table_dir}/batches", _STATE_SCHEMA, _latest)


def read_latest_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed state table: one row per key whose latest change is an upsert."""
    latest = _latest(read_batches(spark, f"{table_dir}/batches", _STATE_SCHEMA))
    return latest.where(F.col("op") != "delete").select(
        "unique_key",
        "change_id",
        "change_ts",
        "status",
        "closed_date",
        "resolution_description",
        "resolution_action_updated_date",
    )
