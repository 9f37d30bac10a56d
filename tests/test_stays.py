"""Stays in a status against plain Python, also when a key's changes are cut into parts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from civicpulse.operators.stays import status_stays
from civicpulse.schema import UPDATE_SCHEMA


def expected(changes):
    by_key: dict = {}
    for change in {c[0]: c for c in changes}.values():
        by_key.setdefault(change[1], []).append(change)
    out = []
    for key, rows in by_key.items():
        stays, current = [], None
        for change_id, _, at, op, status, *_ in sorted(rows, key=lambda c: (c[2], c[0])):
            state = None if op == "delete" else (status,)
            if state != current:
                if current is not None:
                    stays[-1][2] = at
                if state is not None:
                    stays.append([status, at, None])
                current = state
        for position, (status, start, end) in enumerate(stays, 1):
            days = None if end is None else (end.replace(microsecond=0) - start.replace(microsecond=0)).total_seconds() / 86400
            out.append((key, position, status, start, end, days))
    return out


def made_up_changes(seed):
    """Invented changes: one key has most of them, with long unbroken runs, deletes and equal times."""
    rnd = random.Random(seed)
    start = dt.datetime(2022, 1, 1)
    changes, status = [], "Open"
    for k in range(3_000):
        if rnd.random() < 0.1:
            status = rnd.choice(["Open", "Closed", "closed", None])
        key = "hot" if rnd.random() < 0.8 else f"k{rnd.randrange(80)}"
        at = start + dt.timedelta(minutes=7 * rnd.randrange(3_000), microseconds=rnd.choice([0, 900_000]))
        # The status follows the time for the most part, so that runs cross the borders of parts.
        by_time = "Open" if at.day % 9 < 6 else status
        op = "delete" if rnd.random() < 0.03 else "upsert"
        changes.append((k, key, at, op, by_time if op == "upsert" else rnd.choice([None, "Closed"]), None, None, None))
    changes += [(10_000 + k, "steady", start + dt.timedelta(hours=k), "upsert", "Open", None, None, None) for k in range(500)]
    return changes + changes[::40]


@pytest.mark.parametrize("rows_per_part", [1_000_000, 200, 30])
def test_stays_match_plain_python(spark, rows_per_part):
    changes = made_up_changes(rows_per_part)
    table = spark.createDataFrame(changes, UPDATE_SCHEMA).repartition(4)
    got = [tuple(r) for r in status_stays(table, rows_per_part).collect()]
    assert sorted(got, key=str) == sorted(expected(changes), key=str)
    assert ("steady", 1, "Open", dt.datetime(2022, 1, 1), None, None) in got


def test_no_changes(spark):
    assert status_stays(spark.createDataFrame([], UPDATE_SCHEMA)).collect() == []
