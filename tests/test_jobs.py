"""Batch jobs: cleaning, the exploration run, the report job and merges."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from civicpulse.plans import catalog, jobs
from civicpulse.schema import REQUEST_COLUMN_NAMES
from civicpulse.sources.tables import read_padded
from civicpulse.workspace import current_version, publish, read_published


def test_clean_job_writes_22_columns_and_profile(spark, small_dir, scratch):
    src = os.path.join(small_dir, "service_requests.parquet")
    out = jobs.clean_requests_job(spark, src, scratch)
    cleaned = spark.read.parquet(out["cleaned"])
    assert len(cleaned.columns) == 22 and len(out["dropped"]) == 19
    assert spark.read.parquet(out["null_profile"]).count() == 41
    padded = read_padded(spark, out["cleaned"])
    assert padded.columns == REQUEST_COLUMN_NAMES
    assert padded.where(F.col("landmark").isNotNull()).count() == 0
    raw = spark.read.parquet(src)
    bad = raw.where(~F.col("open_data_channel_type").isin(["PHONE", "ONLINE", "MOBILE", "UNKNOWN", "OTHER"]) | F.col("open_data_channel_type").isNull())
    assert raw.count() == cleaned.count() + bad.count()


def test_exploration_writes_eleven_outputs_equal_to_each_report(spark, small_dir, scratch):
    src = os.path.join(small_dir, "service_requests.parquet")
    written = {r.output: r.rows for r in jobs.run_exploration(spark, src, scratch).collect()}
    assert len(written) == 11 and written["null_profile"] == 41
    for name in ["top_agencies", "complaint_hotspots", "resolution_by_agency", "monthly_top_complaints"]:
        expected = getattr(catalog, name)(spark, small_dir)
        table = read_published(spark, f"{scratch}/reports/{name}")
        assert written[name] == expected.count()
        assert sorted(map(str, table.collect())) == sorted(map(str, expected.collect()))


def test_report_job_requires_one_existing_path(spark, small_dir, scratch):
    with pytest.raises(ValueError):
        jobs.publish_insight_reports(spark, [], scratch)
    with pytest.raises(Exception):
        jobs.publish_insight_reports(spark, [os.path.join(scratch, "missing.parquet")], scratch)
    src = os.path.join(small_dir, "service_requests.parquet")
    out = {r.output: r.rows for r in jobs.publish_insight_reports(spark, [src], scratch).collect()}
    assert out["row_total"] == spark.read.parquet(src).count() and len(out) == 9
    first = current_version(spark, f"{scratch}/top_agencies")
    jobs.publish_insight_reports(spark, [src], scratch)
    assert current_version(spark, f"{scratch}/top_agencies") > first


def test_uncommitted_versions_stay_invisible(spark, scratch):
    table = os.path.join(scratch, "t")
    publish(spark.range(3), table)
    # A version written without its commit marker, as after a stop mid-run.
    spark.range(10).write.parquet(f"{table}/version=99999999T999999999999-stopped")
    assert read_published(spark, table).count() == 3


def test_merge_job_publishes_and_quarantines(spark, small_dir, scratch):
    snap = os.path.join(small_dir, "service_requests.parquet")
    upd = os.path.join(small_dir, "request_updates.parquet")
    merged = jobs.apply_request_updates(spark, snap, upd, scratch)
    assert merged.count() == merged.select("unique_key").distinct().count()
    known = spark.read.parquet(snap).select("unique_key").distinct()
    q = read_published(spark, f"{scratch}/quarantine")
    assert q.join(known, "unique_key").count() == 0
    again = jobs.apply_request_updates(spark, snap, upd, scratch)
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.collect()))


def test_refresh_keeps_one_row_per_key(spark, small_dir, scratch):
    snap = os.path.join(small_dir, "service_requests.parquet")
    lines = os.path.join(small_dir, "request_export_lines.parquet")
    out = jobs.refresh_snapshot_with_exports(spark, snap, lines, scratch)
    keys = spark.read.parquet(snap).select("unique_key").distinct().count()
    rows, _ = jobs.parse_export_table(spark, lines)
    fresh = rows.select("unique_key").distinct()
    assert out.count() == out.select("unique_key").distinct().count()
    assert out.count() == spark.read.parquet(snap).select("unique_key").union(fresh).distinct().count()
    assert out.count() >= keys


def test_report_job_gives_the_same_tables_without_persisting(spark, small_dir, scratch):
    src = os.path.join(small_dir, "service_requests.parquet")
    kept = {r.output: r.rows for r in jobs.publish_insight_reports(spark, [src], scratch + "/a").collect()}
    scanned = {r.output: r.rows for r in jobs.publish_insight_reports(spark, [src], scratch + "/b", persist_input=False).collect()}
    assert kept == scanned
    for name in ["agency_top_complaints", "resolution_by_acronym"]:
        a = read_published(spark, f"{scratch}/a/{name}").collect()
        b = read_published(spark, f"{scratch}/b/{name}").collect()
        assert sorted(map(str, a)) == sorted(map(str, b))


def test_command_line_job_requires_one_path(spark, small_dir, scratch):
    from civicpulse.plans.submit import main

    src = os.path.join(small_dir, "service_requests.parquet")
    with pytest.raises(ValueError):
        main(["insights", src, src, "--out", scratch + "/x"], spark)
    written = dict(main(["insights", src, "--out", scratch + "/y"], spark))
    assert written["row_total"] == spark.read.parquet(src).count() and len(written) == 9
    assert len(main(["explore", src, "--out", scratch + "/z"], spark)) == 11


def test_reruns_replace_outputs_with_equal_ones(spark, small_dir, scratch):
    snap = os.path.join(small_dir, "service_requests.parquet")
    lines = os.path.join(small_dir, "request_export_lines.parquet")
    first = sorted(map(str, jobs.refresh_snapshot_with_exports(spark, snap, lines, scratch + "/r").collect()))
    version = current_version(spark, scratch + "/r/snapshot")
    second = sorted(map(str, jobs.refresh_snapshot_with_exports(spark, snap, lines, scratch + "/r").collect()))
    assert first == second and current_version(spark, scratch + "/r/snapshot") > version
    a = {r.output: r.rows for r in jobs.run_exploration(spark, snap, scratch + "/e").collect()}
    b = {r.output: r.rows for r in jobs.run_exploration(spark, snap, scratch + "/e").collect()}
    assert a == b
