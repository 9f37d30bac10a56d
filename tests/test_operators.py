"""Operators on small built tables, including the edge cases of every decision."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicpulse.operators import profiling
from civicpulse.operators.changes import apply_changes, duplicate_keys, latest_per_key, refresh_snapshot
from civicpulse.operators.cleaning import clean_requests, exclude_containing, exclude_sentinel, keep_domain
from civicpulse.operators.grouping import partition_count, share_in_parent, top_values
from civicpulse.operators.incidents import group_incidents
from civicpulse.operators.ranking import group_mode, top_per_group
from civicpulse.plans import reports
from civicpulse.schema import REQUEST_SCHEMA, UPDATE_SCHEMA
from tests.rows import request, requests, ts


def test_raw_total_is_the_denominator(spark):
    rows = [request(unique_key=str(i), borough="QUEENS") for i in range(4)]
    rows[3]["open_data_channel_type"] = "990400"
    raw = requests(spark, rows)
    cleaned = keep_domain(raw, "open_data_channel_type", ["PHONE"])
    assert reports.borough_share(cleaned, raw.count()).first().percentage == "75.00 %"
    assert reports.borough_share(cleaned).first().percentage == "100.00 %"


def test_slowest_sorts_before_limiting(spark):
    rows = []
    for a in range(1, 17):
        rows.append(
            request(unique_key=str(a), agency_name=f"Agency {a:02d}", created_date=ts("2020-01-01 00:00:00"),
                    closed_date=ts(f"2020-01-{1 + a:02d} 00:00:00"))
        )
    out = reports.resolution_by_agency(requests(spark, rows)).collect()
    assert [r.avg_time for r in out] == [float(d) for d in range(16, 1, -1)]


def test_dense_ranks_keep_ties(spark):
    counts = [5, 5, 4, 3, 2]
    rows = [{"p": "x", "c": f"c{i}", "n": n} for i, n in enumerate(counts)]
    df = spark.createDataFrame(rows, "p string, c string, n long")
    assert top_per_group(df, "p", "n", 3).count() == 4
    assert group_mode(df, "p", "n").count() == 2


def test_hotspot_zip_in_two_boroughs_gives_two_rows(spark):
    rows = [request(unique_key=str(i), incident_zip="20001", borough="QUEENS") for i in range(3)]
    rows.append(request(unique_key="9", incident_zip="20001", borough="BROOKLYN"))
    out = reports.complaint_hotspots(requests(spark, rows)).collect()
    assert sorted((r.borough, r.count_sr_by_complaint_zipcode) for r in out) == [("BROOKLYN", 4), ("QUEENS", 4)]


def test_sparse_is_strictly_above_the_limit(spark):
    df = spark.createDataFrame([(None if i == 0 else 1, None if i < 2 else 1) for i in range(10)], "a int, b int")
    assert profiling.sparse_column_names(df, 0.1) == ["b"]


def test_domain_checks_count_nulls_apart(spark):
    df = spark.createDataFrame([("PHONE",), ("phone",), ("990400",), (None,)], "open_data_channel_type string")
    row = profiling.domain_violations(df, "open_data_channel_type", ["PHONE"]).first()
    assert (row.violation_count, row.null_count, row.percentage) == (2, 1, "50.00 %")
    assert keep_domain(df, "open_data_channel_type", ["PHONE"]).count() == 1


def test_resolution_statistics_edge_cases(spark):
    t0 = ts("2020-01-10 00:00:00")
    rows = [
        request(unique_key="1", agency_name="A", created_date=t0, closed_date=ts("2020-01-09 00:00:00")),
        request(unique_key="2", agency_name="A", created_date=t0, closed_date=ts("2020-01-13 00:00:00")),
        request(unique_key="3", agency_name="B", created_date=t0, closed_date=None),
        request(unique_key="4", agency_name="C", created_date=t0, closed_date=ts("2020-01-11 00:00:00")),
        request(unique_key="5", agency_name="D", created_date=t0, closed_date=ts("2020-01-09 00:00:00")),
        request(unique_key="6", agency_name="D", created_date=t0, closed_date=ts("2020-01-11 00:00:00")),
    ]
    out = {r.agency_name: r for r in reports.resolution_by_agency(requests(spark, rows)).collect()}
    a = out["A"]
    assert (a.avg_time, a.max_time, a.min_time, a.stddev, a.coefficient_var) == (1.0, 3.0, "Undefined", 2.8284, 2.83)
    b = out["B"]
    assert (b.avg_time, b.min_time, b.stddev, b.coefficient_var) == (None, "Undefined", None, None)
    c = out["C"]
    assert (c.stddev, c.coefficient_var) == (None, None)
    d = out["D"]
    assert (d.avg_time, d.stddev, d.coefficient_var) == (0.0, 1.4142, None)


def test_empty_input_gives_empty_reports_and_zero_counts(spark):
    empty = spark.createDataFrame([], REQUEST_SCHEMA)
    assert reports.top_agencies(empty, 0).count() == 0
    profile = profiling.null_profile(empty).collect()
    assert len(profile) == 41 and all(r.null_count == 0 and r.percentage is None for r in profile)
    assert profiling.null_counts(empty).first()[0] == 0


def test_substring_filters_are_case_sensitive_and_drop_nulls(spark):
    df = spark.createDataFrame([("School - A",), ("school b",), (None,)], "agency_name string")
    assert [r[0] for r in exclude_containing(df, "agency_name", "School").collect()] == ["school b"]
    loc = spark.createDataFrame([("1", "Q"), ("Unspecified", "Q"), (None, "Q"), ("2", "unspecified")], "z string, b string")
    assert exclude_sentinel(loc, ["z", "b"]).count() == 2


def test_top_values_break_ties_by_value_then_null_last(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("c",)], "v string")
    assert [tuple(r) for r in top_values(df, "v", 3).collect()] == [("c", 2), ("a", 1), ("b", 1)]
    assert [tuple(r) for r in top_values(df, "v", 10).collect()][-1] == (None, 1)


def test_cleaning_measures_sparsity_before_filtering_and_guards_the_channel(spark):
    rows = [request(unique_key=str(i), landmark=None if i < 5 else "X") for i in range(10)]
    rows[0]["open_data_channel_type"] = None
    cleaned, dropped = clean_requests(requests(spark, rows))
    assert "landmark" in dropped and "unique_key" not in dropped
    assert cleaned.count() == 9
    assert cleaned.where(F.col("city") != "Unspecified").count() == 0
    bad = [request(unique_key=str(i), open_data_channel_type=None if i < 5 else "PHONE") for i in range(10)]
    with pytest.raises(ValueError):
        clean_requests(requests(spark, bad))


def test_group_counts_survive_repartitioning(spark, small_dir):
    from civicpulse.plans.catalog import requests_table

    raw = requests_table(spark, small_dir)
    a = sorted(map(tuple, share_in_parent(raw, "borough", "complaint_type").collect()), key=str)
    b = sorted(map(tuple, share_in_parent(raw.repartition(7), "borough", "complaint_type").collect()), key=str)
    assert a == b
    per_row = partition_count(raw.select("agency_name"), "agency_name", "n").groupBy("agency_name", "n").agg(F.count("*").alias("rows"))
    assert per_row.where(F.col("n") != F.col("rows")).count() == 0
    assert per_row.count() == raw.select("agency_name").distinct().count()


def test_incidents_split_on_gaps_over_a_day(spark):
    times = ["2020-01-01 08:00:00", "2020-01-01 20:00:00", "2020-01-02 19:59:59", "2020-01-04 00:00:00", "2020-01-04 00:00:00"]
    df = spark.createDataFrame([("A", "Noise", ts(t)) for t in times], "incident_address string, complaint_type string, created_date timestamp_ntz")
    out = sorted(tuple(r) for r in group_incidents(df, ["incident_address", "complaint_type"]).collect())
    assert [(r[2], r[3], r[4]) for r in out] == [
        (ts("2020-01-01 08:00:00"), ts("2020-01-02 19:59:59"), 3),
        (ts("2020-01-04 00:00:00"), ts("2020-01-04 00:00:00"), 2),
    ]


def test_incidents_match_an_ordered_scan(spark, odd_dir):
    from civicpulse.plans.catalog import duplicate_complaint_groups, requests_table

    got = sorted(tuple(r) for r in duplicate_complaint_groups(spark, odd_dir).collect())
    rows = (
        requests_table(spark, odd_dir)
        .dropDuplicates(["unique_key"])
        .where(F.col("incident_address").isNotNull() & F.col("complaint_type").isNotNull())
        .select("incident_address", "complaint_type", "created_date")
        .collect()
    )
    groups: dict = {}
    for a, c, t in rows:
        groups.setdefault((a, c), []).append(t)
    want = []
    for (a, c), times in groups.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if (t - prev).total_seconds() > 86400:
                want.append((a, c, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((a, c, start, prev, n))
    assert got == sorted(want)


def test_latest_change_wins_and_deletes_remove(spark):
    snap = requests(spark, [request(unique_key=k, status="Open") for k in ["1", "1", "2", "3"]])
    # Made-up change feed for the test: a repeated delivery, a late change, a delete, an unknown key.
    changes = spark.createDataFrame(
        [
            (1, "1", ts("2020-01-02 00:00:00"), "upsert", "Closed", ts("2020-01-02 00:00:00"), "done", None),
            (1, "1", ts("2020-01-02 00:00:00"), "upsert", "Closed", ts("2020-01-02 00:00:00"), "done", None),
            (2, "1", ts("2020-01-01 00:00:00"), "upsert", "Pending", None, None, None),
            (3, "2", ts("2020-01-03 00:00:00"), "delete", None, None, None, None),
            (4, "9", ts("2020-01-03 00:00:00"), "upsert", "Closed", None, None, None),
        ],
        UPDATE_SCHEMA,
    )
    merged, quarantine = apply_changes(snap, changes)
    out = {r.unique_key: r for r in merged.collect()}
    assert sorted(out) == ["1", "3"]
    assert (out["1"].status, out["1"].resolution_description) == ("Closed", "done")
    assert out["3"].status == "Open"
    assert [r.unique_key for r in quarantine.collect()] == ["9"]


def test_refresh_prefers_fresh_rows_and_duplicate_keys(spark):
    snap = requests(spark, [request(unique_key="1", status="Open"), request(unique_key="2", status="Open")])
    fresh = requests(spark, [request(unique_key="2", status="Closed"), request(unique_key="3", status="Open")])
    out = {r.unique_key: r.status for r in refresh_snapshot(snap, fresh).collect()}
    assert out == {"1": "Open", "2": "Closed", "3": "Open"}
    dup = requests(
        spark,
        [
            request(unique_key="1"),
            request(unique_key="1"),
            request(unique_key="2"),
            request(unique_key="2", city="X"),
            request(unique_key="3"),
            request(unique_key="4", city="X", landmark=None),
            request(unique_key="4", city=None, landmark="X"),
        ],
    )
    got = sorted(tuple(r) for r in duplicate_keys(dup, "unique_key").collect())
    assert got == [("1", 2, True), ("2", 2, False), ("4", 2, False)]
    lk = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z")], "k string, o int, v string")
    assert sorted(tuple(r) for r in latest_per_key(lk, "k", ["o"]).collect()) == [("a", 2, "y"), ("b", 1, "z")]


def test_complaints_for_one_agency(spark):
    from civicpulse.plans.explore import complaints_for_agency

    rows = [request(unique_key=str(i), agency_name="A", complaint_type=t) for i, t in enumerate(["x", "x", "y", None, "z"])]
    rows.append(request(unique_key="9", agency_name="a", complaint_type="w"))
    got = [tuple(r) for r in complaints_for_agency(requests(spark, rows), "A", 3).collect()]
    assert got == [("x", 2), ("y", 1), ("z", 1)]


def test_noise_hotspots_match_every_noise_type(spark):
    from civicpulse.plans.explore import hotspots

    types = ["Noise", "Noise - Commercial", "HEATING", "noise", None]
    rows = [request(unique_key=str(i), complaint_type=t, borough="EASTBANK", incident_zip="20001") for i, t in enumerate(types)]
    out = {(r.dimension, r.value): r["count"] for r in hotspots(requests(spark, rows), "Noise").collect()}
    assert out == {("borough", "EASTBANK"): 2, ("incident_zip", "20001"): 2}
