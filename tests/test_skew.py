"""A key holding a third of all rows: results stay exact and no plan puts the hot
key's rows through a single window or shuffle-join task."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicpulse.plans import explore, reports
from civicpulse.schema import REQUEST_SCHEMA, REQUEST_COLUMN_NAMES


@pytest.fixture(scope="module")
def skewed(spark):
    rows = []
    base = dt.datetime(2020, 1, 1)
    for i in range(3000):
        hot = i % 3 == 0
        values = {
            "unique_key": str(i),
            "created_date": base + dt.timedelta(hours=7 * i),
            "closed_date": base + dt.timedelta(hours=7 * i + (i % 50)),
            "agency": "HOT" if hot else f"A{i % 40}",
            "agency_name": "Hot Agency" if hot else f"Agency {i % 40}",
            "complaint_type": "Noise" if hot else f"Type {i % 7}",
            "incident_address": "1 BUSY PLAZA" if hot else f"{i} ELM ST",
            "status": "Closed",
            "borough": "NORTHGATE",
            "open_data_channel_type": "PHONE",
        }
        rows.append(tuple(values.get(c) for c in REQUEST_COLUMN_NAMES))
    return spark.createDataFrame(rows, REQUEST_SCHEMA).repartition(6)


def test_per_row_group_counts_broadcast_the_groups(spark, skewed):
    out = explore.agency_volume_per_request(skewed)
    out.collect()  # Spark picks the join from the size it measures
    plan = out._jdf.queryExecution().executedPlan().toString()
    final = plan.split("Initial Plan")[0]
    assert "BroadcastHashJoin" in final and "SortMergeJoin" not in final
    counts = {r.agency_name: r.agency_requests for r in out.select("agency_name", "agency_requests").distinct().collect()}
    assert counts["Hot Agency"] == 1000 and out.count() == 3000


def test_hot_address_incidents(spark, skewed):
    out = explore.duplicate_complaint_groups(skewed).where(F.col("incident_address") == "1 BUSY PLAZA").collect()
    # Hot rows come every 21 hours: one incident spanning all 1000 of them.
    assert len(out) == 1 and out[0].requests == 1000


def test_hot_agency_reports_are_exact(spark, skewed):
    top = reports.agency_top_complaints(skewed).where(F.col("agency_name") == "Hot Agency").collect()
    assert [(r.complaint_type, r.count_sr_by_agency_complaint, r.percentage_in_agency) for r in top] == [("Noise", 1000, "100.00 %")]
    stats = {r.agency_name: r for r in explore.resolution_vs_agency_stats(skewed).collect()}
    assert stats["Hot Agency"].agency_max_days == 49 / 24


def test_group_counts_without_broadcast_shuffle_and_agree(spark, skewed):
    from civicpulse.operators.grouping import partition_count

    rows = skewed.select("unique_key", "agency_name")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = partition_count(rows, "agency_name", "n")
        got = sorted(map(tuple, shuffled.collect()))
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastExchange" not in plan
    broadcast = partition_count(rows, "agency_name", "n")
    assert got == sorted(map(tuple, broadcast.collect()))
