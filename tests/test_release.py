"""The monthly release and the comparison of snapshots."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from civicpulse.operators.changes import apply_changes, compare_snapshots, refresh_snapshot
from civicpulse.plans import jobs, release
from civicpulse.schema import EXPORT_LINE_SCHEMA, UPDATE_SCHEMA
from civicpulse.sources.exports import parse_export_lines
from civicpulse.sources.tables import read_requests, read_table
from civicpulse.workspace import current_version
from tests.rows import request, requests


def expected_changes(before, after):
    """Per agency name, from the rows of both versions as dictionaries."""
    old, new = ({r["unique_key"]: r for r in rows} for rows in (before, after))
    counts: dict = {}
    for key in old.keys() | new.keys():
        if key in old:
            counts.setdefault(old[key]["agency_name"], Counter()).update(before=1, removed=key not in new)
        if key in new:
            changed = key in old and old[key] != new[key]
            counts.setdefault(new[key]["agency_name"], Counter()).update(after=1, added=key not in old, changed=changed)
    return sorted((name, *(c[k] for k in ("before", "added", "removed", "changed", "after"))) for name, c in counts.items())


def test_comparison_matches_plain_python(spark):
    before = [request(unique_key=str(k), agency_name="AB"[k % 2], borough=None if k % 3 else "X") for k in range(40)]
    after = [dict(r) for r in before[5:]] + [request(unique_key="new", agency_name="C")]
    after[0]["landmark"], after[1]["borough"], after[2]["agency_name"] = "park", "Y", "C"
    # A value that moves to the column beside it is a change too.
    after[3]["street_name"], before[8]["cross_street_1"] = "MAIN", "MAIN"
    got = compare_snapshots(requests(spark, before + before[:3]), requests(spark, after), "agency_name")
    full = [[{**dict.fromkeys(requests(spark, []).columns), **r} for r in rows] for rows in (before, after)]
    assert sorted(map(tuple, got.collect())) == expected_changes(*full)


@pytest.fixture()
def inputs(odd_dir):
    return [os.path.join(odd_dir, f"{name}.parquet") for name in ("service_requests", "request_export_lines", "request_updates")]


def test_release_holds_all_tables_of_one_run(spark, inputs, scratch):
    first = release.publish_monthly_release(spark, *inputs, scratch)
    rows, _ = parse_export_lines(read_table(spark, inputs[1], EXPORT_LINE_SCHEMA))
    snapshot = read_requests(spark, inputs[0])
    refreshed = refresh_snapshot(snapshot, jobs.latest_export_rows(rows))
    merged, _ = apply_changes(refreshed, read_table(spark, inputs[2], UPDATE_SCHEMA))

    def dictionaries(df):
        return [r.asDict() for r in df.collect()]

    new = dictionaries(release.read_release(spark, scratch, "snapshot"))
    assert sorted(map(str, new)) == sorted(map(str, dictionaries(merged.select(snapshot.columns))))
    changes = sorted(map(tuple, first.collect()))
    assert changes == expected_changes(dictionaries(snapshot), new)
    tables = {name: release.read_release(spark, scratch, name).count() for name in release.RELEASE_TABLES}
    assert tables["null_profile"] == 41 and min(tables.values()) > 0 and len(tables) == 15

    # A rerun gives the same release.
    again = release.publish_monthly_release(spark, *inputs, scratch)
    assert sorted(map(tuple, again.collect())) == changes


def test_stopped_release_stays_invisible(spark, inputs, scratch, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(release, "run_exploration", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        release.publish_monthly_release(spark, *inputs, scratch)
    # Two tables are written, but none belongs to a release.
    assert current_version(spark, scratch) is None
