"""Wall-clock timestamps give the same results whatever the session time zone."""

from __future__ import annotations

import pytest

from civicpulse.plans import catalog
from civicpulse.plans.sql import reference_sql
from tests.compare import assert_same_rows, duckdb_rows

TIME_QUERIES = [
    "request_durations",
    "requests_by_hour",
    "daily_request_counts",
    "open_backlog_by_agency",
    "resolution_by_acronym",
    "agency_monthly_kpis",
    "duplicate_complaint_groups",
    "mean_resolution",
]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_time_queries_ignore_the_session_zone(spark, odd_dir, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for name in TIME_QUERIES:
            df = getattr(catalog, name)(spark, odd_dir)
            _, expected = duckdb_rows(odd_dir, reference_sql(name))
            assert_same_rows([tuple(r) for r in df.collect()], expected, 1e-4 if name.startswith("resolution") else 1e-9, name)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hours_skipped_by_a_zone_count(spark):
    from civicpulse.functions.expressions import duration_seconds, longer_than

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("select timestamp_ntz'2021-03-14 02:30:00.7' a, timestamp_ntz'2021-03-14 03:30:00.2' b")
        row = row.select(duration_seconds("a", "b"), longer_than("a", "b", 0.9), longer_than("a", "b", 1)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == (3600, True, False)
