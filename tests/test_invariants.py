"""Laws that hold between queries on the same tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicpulse.plans import catalog


def test_pair_counts_sum_to_their_parent(spark, odd_dir):
    share = catalog.complaint_share_in_borough(spark, odd_dir)
    sums = share.groupBy("borough", "borough_requests").agg(F.sum("pair_requests").alias("s"))
    assert sums.where(F.col("s") != F.col("borough_requests")).count() == 0
    years = catalog.channel_by_year(spark, odd_dir)
    per_year = years.groupBy("year", "count_sr_by_year").agg(F.sum("count_sr_by_year_channel").alias("s"))
    assert per_year.where(F.col("s") != F.col("count_sr_by_year")).count() == 0


def test_raw_channel_counts_equal_the_cleaned_pairs(spark, odd_dir):
    raw = {(r.created_year, r.open_data_channel_type): r["count"] for r in catalog.channel_counts_by_year(spark, odd_dir).collect()}
    cleaned = {(r.year, r.open_data_channel_type): r.count_sr_by_year_channel for r in catalog.channel_by_year(spark, odd_dir).collect()}
    assert raw == cleaned


def test_hour_and_month_totals_cover_the_rows(spark, odd_dir):
    n = catalog.requests_table(spark, odd_dir).count()
    assert sum(r["count"] for r in catalog.requests_by_hour(spark, odd_dir).collect()) == n
    heat = catalog.borough_hour_heatmap(spark, odd_dir)
    hours = sum(F.col(f"h{h:02d}") for h in range(24))
    assert heat.agg(F.sum(hours)).first()[0] == n
    boroughs = {r.borough: r["count"] for r in catalog.requests_table(spark, odd_dir).groupBy("borough").count().collect()}
    assert {r.borough: r.s for r in heat.select("borough", hours.alias("s")).collect()} == boroughs


def test_cleaned_shares_cover_the_cleaned_rows(spark, odd_dir):
    cleaned = catalog.clean_requests(spark, odd_dir).count()
    assert sum(r.count_service_requests for r in catalog.channel_share(spark, odd_dir).collect()) == cleaned
    assert sum(r.count_service_requests for r in catalog.borough_share(spark, odd_dir).collect()) == cleaned
    rollup = {r.level: r.requests for r in catalog.channel_year_rollup(spark, odd_dir).where(F.col("level") == "total").collect()}
    assert rollup["total"] == cleaned


def test_preview_shows_twenty_existing_requests(spark, odd_dir):
    shown = catalog.preview_requests(spark, odd_dir)
    raw = catalog.requests_table(spark, odd_dir)
    assert shown.count() == 20
    columns = ["unique_key", "agency_name", "complaint_type", "status"]
    existing = {tuple(r) for r in raw.select(columns).collect()}
    assert shown.columns == columns and {tuple(r) for r in shown.collect()} <= existing


def test_share_still_open_never_rises(spark, odd_dir):
    curves: dict = {}
    for r in catalog.closing_curve_by_agency(spark, odd_dir).orderBy("agency_name", "day").collect():
        assert 0 <= r.share_open <= 1 and 0 < r.closed <= r.at_risk
        curves.setdefault(r.agency_name, []).append(r.share_open)
    assert all(later <= earlier for curve in curves.values() for earlier, later in zip(curve, curve[1:]))


def test_new_export_values_never_occur_in_the_snapshot(spark, odd_dir):
    exports = [r.asDict() for r in catalog.incremental_export_load(spark, odd_dir).collect()]
    snapshot = [r.asDict() for r in catalog.requests_table(spark, odd_dir).collect()]
    want = []
    for column in catalog.PROFILED_COLUMNS:
        new = {r[column] for r in exports} - {r[column] for r in snapshot} - {None}
        want += [(column, value, sum(r[column] == value for r in exports)) for value in new]
    assert sorted(map(tuple, catalog.new_export_values(spark, odd_dir).collect())) == sorted(want) != []
