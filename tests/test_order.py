"""Reports whose row order is part of the result."""

from __future__ import annotations

from civicpulse.plans import catalog


def _key(v):
    return (v is None, v)


def test_top_lists_are_ordered_by_count_then_value(spark, odd_dir):
    for name, col in [("top_agencies_raw", "agency_name"), ("top_boroughs_raw", "borough"), ("top_zips", "incident_zip")]:
        rows = [tuple(r) for r in getattr(catalog, name)(spark, odd_dir).collect()]
        assert rows == sorted(rows, key=lambda r: (-r[1], _key(r[0]))), name


def test_null_profile_is_most_null_first_then_column_order(spark, odd_dir):
    rows = catalog.null_profile(spark, odd_dir).collect()
    columns = catalog.requests_table(spark, odd_dir).columns
    assert [r.column_name for r in rows] == sorted(
        columns, key=lambda c: (-next(r.null_count for r in rows if r.column_name == c), columns.index(c))
    )


def test_requests_in_time_order_is_sorted(spark, odd_dir):
    rows = catalog.requests_in_time_order(spark, odd_dir).collect()
    keys = [(r.created_date, r.unique_key) for r in rows]
    assert keys == sorted(keys)


def test_slowest_agencies_come_first(spark, odd_dir):
    rows = catalog.resolution_by_agency(spark, odd_dir).collect()
    assert len(rows) == 15
    assert [r.avg_time for r in rows] == sorted((r.avg_time for r in rows), reverse=True)
    top = catalog.top_agencies(spark, odd_dir).collect()
    assert [(r.count_service_requests, r.agency_name) for r in top] == sorted(
        ((r.count_service_requests, r.agency_name) for r in top), key=lambda t: (-t[0], t[1])
    )
