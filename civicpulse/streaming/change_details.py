"""Give every change the agency, topic and borough of its request, while both still arrive.

Changes and requests are two streams joined by request key. Each side keeps what has arrived in its state, so
a change that comes before its request waits there, however long, and appears with it. Neither side may forget
rows, so the state grows with the feed; it is kept on disk and in the checkpoint. Copies of a request are
dropped before the join and repeated deliveries of a change when the result is read, so that the result
depends neither on the order of arrival nor on batches or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicpulse.schema import REQUEST_SCHEMA, UPDATE_SCHEMA
from civicpulse.streaming.batches import compact_batches, file_stream, read_batches, start, stateful_session, write_batch

CHANGE_COLUMNS = ["change_id", "unique_key", "change_ts", "op", "status"]
REQUEST_DETAILS = ["agency_name", "complaint_type", "borough"]

_SCHEMA = T.StructType([UPDATE_SCHEMA[c] for c in CHANGE_COLUMNS] + [REQUEST_SCHEMA[c] for c in REQUEST_DETAILS])


def start_change_details(
    spark: SparkSession,
    changes_source: str,
    requests_source: str,
    table_dir: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start joining the files under both sources into ``table_dir``."""
    session = stateful_session(spark)
    # One store of state per partition instead of four.
    session.conf.set("spark.sql.streaming.join.stateFormatVersion", "3")
    changes = file_stream(session, changes_source, UPDATE_SCHEMA, max_files_per_trigger).select(*CHANGE_COLUMNS)
    requests = file_stream(session, requests_source, REQUEST_SCHEMA, max_files_per_trigger)
    requests = requests.select("unique_key", *REQUEST_DETAILS).dropDuplicates(["unique_key"])
    joined = changes.join(requests, "unique_key").select(*_SCHEMA.fieldNames())

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{table_dir}/batches", batch_id)

    return start(joined, handle, checkpoint, "append", available_now)


def _once(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["change_id"])


def compact_change_details(spark: SparkSession, table_dir: str) -> int:
    """Fold the joined batches into one table; returns the last batch covered."""
    return compact_batches(spark, f"{table_dir}/batches", _SCHEMA, _once)


def read_change_details(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per change whose request has arrived."""
    return _once(read_batches(spark, f"{table_dir}/batches", _SCHEMA)).drop("batch_id")
