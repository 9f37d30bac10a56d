"""Load export files as they arrive into a table keyed by request.

The file source records in its checkpoint which files it has read, so each export
file is processed once across restarts. The lines of one export may arrive in several
files and in any order. Each micro-batch keeps the header lines it sees, parses the
lines whose header is known by then, and sets the others aside as pending. All
outputs go to folders keyed by the batch id. Readers parse pending lines with the
headers that have arrived since, so neither the rows nor the quarantine depend on how
lines are grouped into files and batches. The keyed table is the latest row per
``unique_key`` by ``(file_name, line_no)`` over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicpulse.operators.changes import latest_per_key
from civicpulse.schema import EXPORT_LINE_SCHEMA, REQUEST_COLUMN_NAMES, REQUEST_SCHEMA
from civicpulse.sources.exports import REASON_NO_HEADER, check_export_lines, split_checked
from civicpulse.streaming.batches import compact_batches, file_stream, read_batches, start, write_batch

_ROW_SCHEMA = T.StructType(
    [
        *REQUEST_SCHEMA.fields,
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)


_LINE_SCHEMA = T.StructType(QUARANTINE_SCHEMA.fields[:3])


def start_export_loader(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start loading export-line files under ``source`` into ``table_dir``."""
    lines = file_stream(spark, source, EXPORT_LINE_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("line_no = 1").select(*_LINE_SCHEMA.fieldNames()), f"{table_dir}/headers", batch_id)
        headers = read_batches(spark, f"{table_dir}/headers", _LINE_SCHEMA)
        checked = check_export_lines(_with_headers(batch.where("line_no <> 1"), headers)).persist()
        try:
            rows, quarantine = split_checked(checked)
            waits = F.col("reason") == REASON_NO_HEADER
            write_batch(rows, f"{table_dir}/rows", batch_id)
            write_batch(quarantine.where(~waits), f"{table_dir}/quarantine", batch_id)
            write_batch(quarantine.where(waits).drop("reason"), f"{table_dir}/pending", batch_id)
        finally:
            checked.unpersist()

    return start(lines, handle, checkpoint, "append", available_now)


def _with_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """``lines`` and the header line of every file known so far."""
    columns = _LINE_SCHEMA.fieldNames()
    return lines.select(*columns).unionByName(headers.select(*columns).distinct())


def _resolved(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """Pending lines parsed with all headers known now: ``(rows, quarantine)``."""
    headers = read_batches(spark, f"{table_dir}/headers", _LINE_SCHEMA)
    pending = read_batches(spark, f"{table_dir}/pending", _LINE_SCHEMA)
    return split_checked(check_export_lines(_with_headers(pending, headers)))


def _latest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, "unique_key", ["file_name", "line_no"]).select(*_ROW_SCHEMA.fieldNames(), "batch_id")


def compact_loaded_exports(spark: SparkSession, table_dir: str) -> tuple[int, int]:
    """Fold loaded rows (latest per key) and quarantined lines (all kept) into one table
    each; returns the last batch covered by each."""
    rows = compact_batches(spark, f"{table_dir}/rows", _ROW_SCHEMA, _latest)
    quarantine = compact_batches(spark, f"{table_dir}/quarantine", QUARANTINE_SCHEMA, lambda df: df)
    return rows, quarantine


def read_loaded_exports(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed table: one row per ``unique_key``, latest file then line winning."""
    late, _ = _resolved(spark, table_dir)
    rows = read_batches(spark, f"{table_dir}/rows", _ROW_SCHEMA)
    rows = rows.unionByName(late.withColumn("batch_id", F.lit(None).cast("long")))
    return _latest(rows).select(*REQUEST_COLUMN_NAMES)


def read_export_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every quarantined line loaded so far."""
    _, late = _resolved(spark, table_dir)
    return read_batches(spark, f"{table_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch_id").unionByName(late)
