"""Batch-keyed output folders shared by the streaming jobs.

Every micro-batch publishes its rows as a committed version of its own folder
``batch_id=<id>``; readers take the committed version of each batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from civicpulse.workspace import current_version, publish, subfolders


STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stateful_session(spark: SparkSession) -> SparkSession:
    """A child session for a stateful stream, keeping state in RocksDB.

    The default state store holds every key in executor memory; RocksDB keeps state
    on local disk with a memory cache and checkpoints it with the stream, so state
    with very many keys fits. The child shares the SparkContext and copies the
    caller's SQL settings, so the caller's own session is left unchanged. A provider
    the caller chose explicitly is kept.
    """
    child = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            child.conf.set(key, value)
    if spark.conf.get(STATE_PROVIDER_CONF, DEFAULT_STATE_PROVIDER) == DEFAULT_STATE_PROVIDER:
        child.conf.set(STATE_PROVIDER_CONF, ROCKSDB_STATE_PROVIDER)
    return child


def stream_source(path: str) -> str:
    """A file-stream source path: folders and globs as given, a single file as a glob.

    The file source lists a folder (or a glob) for new files; a path ending in
    ``.parquet`` without glob characters is taken as one file and wrapped in a
    one-name glob, which matches exactly that file.
    """
    if any(ch in path for ch in "*?[{") or not path.rstrip("/").endswith(".parquet"):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}"


def file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None) -> DataFrame:
    """A Parquet file stream over ``source`` (a folder, a glob or one file) under ``schema``."""
    reader: DataStreamReader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(source))


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Publish one micro-batch's rows as a new version of ``<folder>/batch_id=<id>``.

    A batch replayed after a failure has the same id and input; its new version
    replaces the earlier attempt for readers, and nothing is deleted.
    """
    publish(df, f"{folder}/batch_id={batch_id}")


def _batch_ids(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(name.split("=", 1)[1]) for name in subfolders(spark, folder, "batch_id="))


def _compaction(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """The last batch covered by the latest committed compaction and its folder."""
    done = []
    for name in subfolders(spark, f"{folder}/_compacted", "through="):
        version = current_version(spark, f"{folder}/_compacted/{name}")
        if version is not None:
            done.append((int(name.split("=", 1)[1]), f"{folder}/_compacted/{name}/version={version}"))
    return max(done) if done else (-1, None)


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Committed rows under ``folder`` with their ``batch_id``: the latest compaction, if
    any, followed by every batch written after it."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), True)])
    through, compacted = _compaction(spark, folder)
    paths = []
    for batch in _batch_ids(spark, folder):
        if batch <= through:
            continue
        version = current_version(spark, f"{folder}/batch_id={batch}")
        if version is not None:
            paths.append(f"{folder}/batch_id={batch}/version={version}")
    parts = []
    if compacted is not None:
        parts.append(spark.read.schema(full).parquet(compacted))
    if paths:
        batch = F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=([0-9]+)", 1).cast("long")
        parts.append(spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames(), batch.alias("batch_id")))
    if not parts:
        return spark.createDataFrame([], full)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def compact_batches(
    spark: SparkSession, folder: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]
) -> int:
    """Fold every committed batch into one compacted table; returns the last batch covered.

    ``merge`` reduces rows to the keyed result (for example the latest row per key) and
    must keep ``batch_id``; folding is safe because merging merged rows again gives the
    same result. The compaction is published as ``_compacted/through=<batch>``; readers
    then skip the batches it covers. Nothing is deleted.
    """
    # Only up to the newest committed batch: a batch being written (or replayed after a
    # failure) is always newer than every committed one, and stays outside the fold.
    through = next(
        (b for b in reversed(_batch_ids(spark, folder)) if current_version(spark, f"{folder}/batch_id={b}")), -1
    )
    if through <= _compaction(spark, folder)[0]:
        return through
    rows = read_batches(spark, folder, schema).where(F.col("batch_id") <= through)
    publish(merge(rows), f"{folder}/_compacted/through={through}")
    return through


def start(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str,
    available_now: bool,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` handler and a checkpoint.

    ``available_now`` processes everything present and stops; otherwise the query
    keeps running with the default trigger.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handle_batch)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
