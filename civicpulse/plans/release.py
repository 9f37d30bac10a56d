"""The monthly release: all tables of a month, made from one set of inputs and published together.

A release is one folder that holds the outputs of every step. It is committed once, after the last step, so
readers see either all tables of a release or none. A run that stops halfway leaves the previous release in
place, and a rerun makes the same tables again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicpulse.operators.changes import compare_snapshots
from civicpulse.plans.jobs import EXPLORATION_REPORTS, apply_request_updates, refresh_snapshot_with_exports, run_exploration
from civicpulse.sources.tables import read_requests
from civicpulse.workspace import commit_version, new_version_id, publish, published_path, read_published

# Tables of a release and their places in its folder.
RELEASE_TABLES = {
    "snapshot": "merge/snapshot",
    "rejected_lines": "exports/quarantine",
    "rejected_changes": "merge/quarantine",
    "null_profile": "exploration/null_profile",
    "cleaned": "exploration/cleaned",
    **{name: f"exploration/reports/{name}" for name, _ in EXPLORATION_REPORTS},
    "agency_changes": "agency_changes",
}


def publish_monthly_release(
    spark: SparkSession, snapshot_path: str, lines_path: str, updates_path: str, out_dir: str
) -> DataFrame:
    """Make and publish a release under ``out_dir``; returns its table ``agency_changes``.

    The valid export lines join the snapshot, the change feed is merged in, and the profile, the cleaned table and nine
    reports are built from the result. ``agency_changes`` compares the new snapshot with the old one per agency name.
    """
    version = new_version_id()
    folder = f"{out_dir}/version={version}"
    refresh_snapshot_with_exports(spark, snapshot_path, lines_path, f"{folder}/exports")
    refreshed = published_path(spark, f"{folder}/exports/snapshot")
    merged = apply_request_updates(spark, refreshed, updates_path, f"{folder}/merge")
    run_exploration(spark, published_path(spark, f"{folder}/merge/snapshot"), f"{folder}/exploration")
    publish(compare_snapshots(read_requests(spark, snapshot_path), merged, "agency_name"), f"{folder}/agency_changes")
    commit_version(spark, out_dir, version)
    return read_release(spark, out_dir, "agency_changes")


def read_release(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A table of the current release, by its name in :data:`RELEASE_TABLES`."""
    return read_published(spark, f"{published_path(spark, out_dir)}/{RELEASE_TABLES[table]}")
