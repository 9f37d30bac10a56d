"""Physical plans: filters reach the scan, columns are pruned, no Python in the hot path,
and windows only see aggregated rows."""

from __future__ import annotations

import re

import pytest

from civicpulse.plans import catalog


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_channel_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(catalog.channel_share(spark, small_dir))
    assert any("PushedFilters: [In(open_data_channel_type" in s for s in scans(plan))


def test_reports_read_only_the_columns_they_need(spark, small_dir):
    plan = plan_of(catalog.borough_share(spark, small_dir))
    for scan in scans(plan):
        schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
        assert len(schema.split(",")) <= 3, scan


@pytest.mark.parametrize(
    "name",
    ["agency_top_complaints", "complaint_hotspots", "hourly_top_complaint", "monthly_top_complaints", "channel_by_year",
     "resolution_by_agency", "value_profile", "top_descriptors_per_complaint", "duplicate_complaint_groups"],
)
def test_no_python_evaluation_and_windows_after_aggregation(spark, small_dir, name):
    df = getattr(catalog, name)(spark, small_dir)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if line.lstrip(" :+-").startswith("Window "):
            below = "\n".join(lines[i + 1 :])
            assert "Aggregate" in below, f"{name}: window over unaggregated rows"


def test_top_k_is_a_distributed_top_k(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_of(catalog.top_agencies_raw(spark, small_dir))
