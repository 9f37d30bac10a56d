"""Batch jobs: cleaning, the exploration run, the report job, export loads and merges.

Jobs read their inputs from paths, publish their outputs under a folder they are
given, and return what they wrote. Every output is a new table version that becomes
visible only once complete, so a rerun replaces the previous result and a stopped
run leaves nothing partial in view. Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions import format_percent
from civicpulse.operators.changes import apply_changes, latest_per_key, refresh_snapshot
from civicpulse.operators.cleaning import fill_strings, keep_domain
from civicpulse.plans import reports
from civicpulse.plans.explore import split_invalid_requests
from civicpulse.schema import (
    EXPORT_LINE_SCHEMA,
    REQUEST_COLUMN_NAMES,
    SPARSE_FRACTION,
    UNSPECIFIED,
    UPDATE_SCHEMA,
    VALID_CHANNELS,
)
from civicpulse.sources.exports import check_export_lines, parse_export_lines, split_checked
from civicpulse.sources.tables import read_requests, read_table
from civicpulse.workspace import publish, published_path, read_published

CHANNEL = "open_data_channel_type"


def cleaned_rows(raw: DataFrame) -> DataFrame:
    """The rows cleaning keeps, with null strings filled; all columns kept.

    Dropping sparse columns changes the columns, never the rows, so reports that
    need only well-filled columns can read this without a profiling pass.
    """
    return fill_strings(keep_domain(raw, CHANNEL, VALID_CHANNELS), UNSPECIFIED)


def profile_nulls(raw: DataFrame) -> tuple[int, list[tuple[str, int]]]:
    """Row count and per-column null counts of ``raw`` in one pass (one row to the driver)."""
    row = raw.agg(
        F.count(F.lit(1)).alias("__rows__"), *[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns]
    ).first()
    return row["__rows__"], [(c, row[c]) for c in raw.columns]


def clean_requests_job(
    spark: SparkSession, raw_path: str, out_dir: str, max_fraction: float = SPARSE_FRACTION
) -> dict:
    """Profile, clean and write a raw request table.

    Publishes ``<out_dir>/null_profile`` (one row per column, most-null first) and
    ``<out_dir>/cleaned`` as new Parquet versions that replace earlier runs. Sparse
    columns are chosen from the raw profile before any row is removed; the job fails
    if the channel column would be dropped. Returns the folders of the written
    versions, the raw row count and the dropped columns.
    """
    raw = read_requests(spark, raw_path)
    rows, counts = profile_nulls(raw)
    limit = Decimal(rows) * Decimal(str(max_fraction))
    dropped = [c for c, n in counts if Decimal(n) > limit]
    if CHANNEL in dropped:
        raise ValueError(f"column {CHANNEL!r} is over the null limit; cleaning cannot filter channels")
    listed = spark.createDataFrame(
        [(i, c, n) for i, (c, n) in enumerate(counts)], "position int, column_name string, null_count bigint"
    )
    profile = listed.orderBy(F.col("null_count").desc(), "position").select(
        "column_name", "null_count", format_percent(F.try_divide(F.col("null_count"), F.lit(rows))).alias("percentage")
    )
    publish(profile.coalesce(1), f"{out_dir}/null_profile")
    cleaned = fill_strings(keep_domain(raw, CHANNEL, VALID_CHANNELS).drop(*dropped), UNSPECIFIED)
    publish(cleaned, f"{out_dir}/cleaned")
    return {
        "null_profile": published_path(spark, f"{out_dir}/null_profile"),
        "cleaned": published_path(spark, f"{out_dir}/cleaned"),
        "raw_rows": rows,
        "dropped": dropped,
    }


def _written_rows(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def _published_rows(spark: SparkSession, table_dir: str) -> int:
    return read_published(spark, table_dir).count()


EXPLORATION_REPORTS: list[tuple[str, Callable[[DataFrame, int], DataFrame]]] = [
    ("top_agencies", lambda df, t: reports.top_agencies(df, t)),
    ("agency_top_complaints", lambda df, t: reports.agency_top_complaints(df)),
    ("borough_share", lambda df, t: reports.borough_share(df, t)),
    ("channel_share", lambda df, t: reports.channel_share(df, t)),
    ("channel_by_year", lambda df, t: reports.channel_by_year(df)),
    ("complaint_hotspots", lambda df, t: reports.complaint_hotspots(df)),
    ("hourly_top_complaint", lambda df, t: reports.hourly_top_complaint(df, t)),
    ("resolution_by_agency", lambda df, t: reports.resolution_by_agency(df)),
    ("monthly_top_complaints", lambda df, t: reports.monthly_top_complaints(df, t)),
]


def run_exploration(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    """Profile and clean the raw table, then write the nine reports on the cleaned rows.

    Shares of the total use the raw row count. Every output is published under
    ``out_dir`` as a new version replacing the last run's; returns ``output, rows`` for
    the eleven outputs.
    """
    cleaning = clean_requests_job(spark, raw_path, out_dir)
    total = cleaning["raw_rows"]
    cleaned = spark.read.parquet(cleaning["cleaned"])  # each report scans only its own columns
    written = [
        ("null_profile", _written_rows(spark, cleaning["null_profile"])),
        ("cleaned", cleaned.count()),
    ]
    for name, build in EXPLORATION_REPORTS:
        table = f"{out_dir}/reports/{name}"
        publish(build(cleaned, total).coalesce(1), table)
        written.append((name, _published_rows(spark, table)))
    return spark.createDataFrame(written, "output string, rows bigint")


# Columns the report job needs; the persisted projection holds only these.
INSIGHT_COLUMNS = [
    "agency",
    "agency_name",
    "complaint_type",
    "borough",
    "incident_zip",
    "open_data_channel_type",
    "created_date",
    "closed_date",
    "status",
]

INSIGHT_REPORTS: list[tuple[str, Callable[[DataFrame, int], DataFrame]]] = [
    ("top_agencies", lambda df, t: reports.top_agencies(df, t)),
    ("agency_top_complaints", lambda df, t: reports.agency_top_complaints(df)),
    ("borough_share", lambda df, t: reports.borough_share(df, t)),
    ("channel_share", lambda df, t: reports.channel_share(df, t)),
    ("channel_by_year", lambda df, t: reports.channel_by_year(df)),
    ("complaint_hotspots", lambda df, t: reports.complaint_hotspots(df)),
    ("hourly_top_complaint", lambda df, t: reports.hourly_top_complaint(df, t)),
    ("resolution_by_acronym", lambda df, t: reports.resolution_by_acronym(df)),
]


def publish_insight_reports(
    spark: SparkSession, args: Sequence[str], out_dir: str, persist_input: bool = True
) -> DataFrame:
    """Submittable report job: ``args`` must be exactly one Parquet path.

    Reads it under the declared schema (a missing path fails the job), counts the
    rows, and publishes eight report tables under ``out_dir/<report>`` as new
    versions, each visible only once completely written. With ``persist_input`` the
    nine needed columns are persisted once and the eight reports share one scan;
    without it each report scans only its own columns from Parquet, which suits
    inputs too large to keep. Returns ``output, rows``.
    """
    if len(args) != 1:
        raise ValueError("usage: publish_insight_reports <path to the requests in Parquet>")
    raw = read_requests(spark, args[0])
    narrow = raw.select(*INSIGHT_COLUMNS)
    if persist_input:
        narrow = narrow.persist()
    try:
        total = narrow.count()
        written = [("row_total", total)]
        for name, build in INSIGHT_REPORTS:
            table = f"{out_dir}/{name}"
            publish(build(narrow, total).coalesce(1), table)
            written.append((name, read_published(spark, table).count()))
    finally:
        if persist_input:
            narrow.unpersist()
    return spark.createDataFrame(written, "output string, rows bigint")


def quarantine_invalid_requests_job(spark: SparkSession, raw_path: str, out_dir: str) -> dict:
    """Write rows failing the channel or time-order checks, with reasons, to a quarantine
    table; the passing rows are returned for the clean flow."""
    passing, quarantined = split_invalid_requests(read_requests(spark, raw_path))
    publish(quarantined, f"{out_dir}/quarantine")
    return {"quarantine": published_path(spark, f"{out_dir}/quarantine"), "passing": passing}


def parse_export_table(spark: SparkSession, lines_path: str) -> tuple[DataFrame, DataFrame]:
    """Parse an export-lines table; ``(rows, quarantine)`` as in :func:`parse_export_lines`."""
    return parse_export_lines(read_table(spark, lines_path, EXPORT_LINE_SCHEMA))


def _checked_exports(spark: SparkSession, lines_path: str) -> DataFrame:
    return check_export_lines(read_table(spark, lines_path, EXPORT_LINE_SCHEMA)).persist()


def convert_export_to_parquet(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Parse export lines and publish typed rows to ``<out_dir>/rows`` and invalid lines
    to ``<out_dir>/quarantine``; a rerun publishes new versions that replace them.
    Returns the written rows."""
    checked = _checked_exports(spark, lines_path)
    try:
        rows, quarantine = split_checked(checked)
        publish(rows.select(*REQUEST_COLUMN_NAMES), f"{out_dir}/rows")
        publish(quarantine, f"{out_dir}/quarantine")
    finally:
        checked.unpersist()
    return read_requests(spark, published_path(spark, f"{out_dir}/rows"))


def export_quarantine_summary(spark: SparkSession, lines_path: str) -> DataFrame:
    """Rejected export lines per ``file_name`` and ``reason``: ``lines`` and the share of the
    file's data lines that were rejected (empty lines and headers not counted)."""
    checked = check_export_lines(read_table(spark, lines_path, EXPORT_LINE_SCHEMA))
    # One aggregation by (file, reason); valid lines form the null-reason group. Filtering
    # only after it keeps the parse from being expanded into a filter condition.
    counts = checked.groupBy("file_name", F.col("_reason").alias("reason")).agg(F.count(F.lit(1)).alias("lines"))
    per_file = F.sum("lines").over(Window.partitionBy("file_name"))
    return (
        counts.withColumn("_data_lines", per_file)
        .where(F.col("reason").isNotNull())
        .select("file_name", "reason", "lines", (F.col("lines") / F.col("_data_lines")).alias("share_of_file"))
    )


def latest_export_rows(rows: DataFrame) -> DataFrame:
    """One parsed export row per key: the greatest file name wins, then the greatest line."""
    return latest_per_key(rows, "unique_key", ["file_name", "line_no"]).select(*REQUEST_COLUMN_NAMES)


def refresh_snapshot_with_exports(spark: SparkSession, snapshot_path: str, lines_path: str, out_dir: str) -> DataFrame:
    """Add valid export rows to the snapshot, one row per key, and publish the new snapshot.

    A key present in both takes the export row. Invalid export lines are published to
    ``<out_dir>/quarantine``; the snapshot is published as a new version of
    ``<out_dir>/snapshot`` that replaces the old one atomically. Returns it.
    """
    checked = _checked_exports(spark, lines_path)
    try:
        rows, quarantine = split_checked(checked)
        publish(quarantine, f"{out_dir}/quarantine")
        snapshot = read_requests(spark, snapshot_path)  # the refresh also reduces copies to one row
        publish(refresh_snapshot(snapshot, latest_export_rows(rows)), f"{out_dir}/snapshot")
    finally:
        checked.unpersist()
    return read_published(spark, f"{out_dir}/snapshot")


def apply_request_updates(spark: SparkSession, snapshot_path: str, updates_path: str, out_dir: str) -> DataFrame:
    """Merge the change feed into the snapshot and publish it under ``<out_dir>/snapshot``.

    Changes for unknown keys go to ``<out_dir>/quarantine``. Returns the merged table.
    """
    merged, quarantine = apply_changes(
        read_requests(spark, snapshot_path), read_table(spark, updates_path, UPDATE_SCHEMA)
    )
    publish(quarantine, f"{out_dir}/quarantine")
    publish(merged, f"{out_dir}/snapshot")
    return read_published(spark, f"{out_dir}/snapshot")
