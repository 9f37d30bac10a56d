"""The stream of daily counts: the same surges whatever the order of arrival, the batches and the restarts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from civicpulse.streaming import compact_daily_counts, read_surges, start_daily_counts
from tests.rows import request, requests

START = dt.datetime(2010, 1, 1)


def made_up_requests():
    """Invented requests: a steady flow with two sudden peaks, one of them before four weeks of records."""
    rows = []
    for day in range(80):
        for k in range(40 if day in (10, 60) else 1 + day % 3):
            at = START + dt.timedelta(days=day, hours=k % 24)
            rows.append(request(unique_key=f"{day}-{k}", created_date=at, borough=None if day % 2 else "X"))
    return rows


def expected(rows):
    counts = Counter((r["borough"], r["created_date"].date()) for r in rows)
    out = []
    for (borough, day), n in counts.items():
        before = sum(counts[borough, day - dt.timedelta(days=k)] for k in range(1, 29))
        known = day >= dt.date(2010, 1, 29)
        surge = n >= 5 and 28 * n >= 3 * before if known else None
        out.append(("Noise - Residential", borough, day, n, before / 28 if known else None, surge))
    return sorted(out, key=str)


def test_late_copies_and_restarts(spark, scratch):
    rows = made_up_requests()
    # The newest arrive first, and copies of some requests come in every batch.
    rows.reverse()
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    for part in range(3):
        arrived = rows[part::3] + rows[::17]
        requests(spark, arrived).coalesce(1).write.parquet(f"{scratch}/landing/part={part}")
        query = start_daily_counts(spark, f"{scratch}/landing", table, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
        if part == 1:
            compact_daily_counts(spark, table)
    got = sorted(map(tuple, read_surges(spark, table).collect()), key=str)
    assert got == expected(rows)
    assert [r[2] for r in got if r[5]] == [dt.date(2010, 3, 2)]
