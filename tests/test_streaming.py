"""Streams: results equal a batch computation whatever the batching, order and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from civicpulse.operators.changes import latest_changes
from civicpulse.schema import EXPORT_LINE_SCHEMA, REQUEST_SCHEMA, UPDATE_SCHEMA
from civicpulse.streaming import (
    compact_change_details,
    compact_hourly_counts,
    compact_latest_state,
    compact_loaded_exports,
    read_change_details,
    read_hourly_counts,
    read_latest_state,
    read_loaded_exports,
    start_change_details,
    start_export_loader,
    start_hourly_counts,
    start_latest_state,
)
from civicpulse.streaming.export_loader import read_export_quarantine
from civicpulse.plans.jobs import latest_export_rows
from civicpulse.sources.exports import parse_export_lines


def _land(df, folder, parts, name):
    """Write ``df`` in ``parts`` pieces, one file each, as separate arrivals."""
    pieces = df.randomSplit([1.0] * parts, seed=5)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}-{i:03d}"))
    return [os.path.join(folder, f"{name}-{i:03d}") for i in range(parts)]


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_latest_state_independent_of_batching_and_restarts(spark, small_dir, scratch):
    updates = spark.read.schema(UPDATE_SCHEMA).parquet(os.path.join(small_dir, "request_updates.parquet"))
    # Arrival order is reversed on purpose: late changes come after newer ones.
    landing = os.path.join(scratch, "landing")
    pieces = updates.orderBy(F.col("change_ts").desc()).randomSplit([1.0] * 4, seed=1)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    for i, piece in enumerate(pieces):
        piece.write.mode("overwrite").parquet(os.path.join(landing, f"part={i}"))
        # A stop after every arrival: each run resumes from the checkpoint.
        _run(start_latest_state(spark, landing, table, ckpt, max_files_per_trigger=1))
        if i == 1:
            assert compact_latest_state(spark, table) >= 1
    # A rerun with nothing new changes nothing.
    _run(start_latest_state(spark, landing, table, ckpt))
    got = read_latest_state(spark, table)
    want = latest_changes(updates).where(F.col("op") == "upsert").select(got.columns)
    assert _rows(got) == _rows(want)


def test_hourly_counts_equal_batch_counts(spark, small_dir, scratch):
    raw = spark.read.schema(REQUEST_SCHEMA).parquet(os.path.join(small_dir, "service_requests.parquet"))
    landing = os.path.join(scratch, "landing")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    for i, piece in enumerate(raw.orderBy(F.col("created_date").desc()).randomSplit([1.0] * 3, seed=2)):
        piece.write.mode("overwrite").parquet(os.path.join(landing, f"part={i}"))
        _run(start_hourly_counts(spark, landing, table, ckpt))
        if i == 0:
            compact_hourly_counts(spark, table)
    got = read_hourly_counts(spark, table)
    want = raw.groupBy(F.window("created_date", "1 hour").alias("w"), "agency_name").count().select(
        F.col("w.start"), F.col("w.end"), "agency_name", "count"
    )
    assert _rows(got) == _rows(want)
    assert got.agg(F.sum("requests")).first()[0] == raw.count()


def test_export_loader_matches_batch_parse(spark, small_dir, scratch):
    lines = spark.read.schema(EXPORT_LINE_SCHEMA).parquet(os.path.join(small_dir, "request_export_lines.parquet"))
    landing = os.path.join(scratch, "landing")
    files = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    for i, name in enumerate(files):
        lines.where(F.col("file_name") == name).coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"f={i:03d}"))
        if i % 3 == 2:
            _run(start_export_loader(spark, landing, table, ckpt))
        if i == 5:
            compact_loaded_exports(spark, table)
    _run(start_export_loader(spark, landing, table, ckpt))
    _run(start_export_loader(spark, landing, table, ckpt))
    rows, quarantine = parse_export_lines(lines)
    assert _rows(read_loaded_exports(spark, table)) == _rows(latest_export_rows(rows))
    assert read_export_quarantine(spark, table).count() == quarantine.count()


def test_export_loader_keeps_lines_that_arrive_apart_from_their_header(spark, small_dir, scratch):
    lines = spark.read.schema(EXPORT_LINE_SCHEMA).parquet(os.path.join(small_dir, "request_export_lines.parquet"))
    landing, table, ckpt = (os.path.join(scratch, name) for name in ("landing", "table", "ckpt"))
    for i, piece in enumerate(lines.repartition(4, F.xxhash64("line_id")).randomSplit([1.0] * 4, seed=8)):
        piece.coalesce(1).write.parquet(os.path.join(landing, f"part={i}"))
        _run(start_export_loader(spark, landing, table, ckpt, max_files_per_trigger=1))
    rows, quarantine = parse_export_lines(lines)
    assert _rows(read_loaded_exports(spark, table)) == _rows(latest_export_rows(rows))
    assert _rows(read_export_quarantine(spark, table)) == _rows(quarantine)


def test_changes_meet_their_requests_in_any_order(spark, odd_dir, scratch):
    changes = spark.read.schema(UPDATE_SCHEMA).parquet(os.path.join(odd_dir, "request_updates.parquet"))
    requests = spark.read.schema(REQUEST_SCHEMA).parquet(os.path.join(odd_dir, "service_requests.parquet"))
    landing = {name: os.path.join(scratch, name) for name in ("changes", "requests")}
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")

    def run(**options):
        _run(start_change_details(spark, landing["changes"], landing["requests"], table, checkpoint, **options))

    # Changes and requests take turns, each stop is followed by a restart, and the last requests come last of all.
    change_parts = changes.randomSplit([1.0] * 3, seed=2)
    request_parts = requests.randomSplit([1.0] * 3, seed=3)
    for i in range(3):
        change_parts[i].write.parquet(f"{landing['changes']}/part={i}")
        if i == 0:
            request_parts[0].limit(0).write.parquet(f"{landing['requests']}/part=none")
        run(max_files_per_trigger=2)
        if i == 1:
            compact_change_details(spark, table)
        request_parts[i].write.parquet(f"{landing['requests']}/part={i}")
    run()
    run()
    got = read_change_details(spark, table)
    details = requests.select("unique_key", "agency_name", "complaint_type", "borough").distinct()
    want = changes.distinct().join(details, "unique_key").select(got.columns)
    assert _rows(got) == _rows(want) and got.count() > 0
