"""Compare a Spark result with rows from DuckDB as multisets, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["service_requests", "request_updates", "request_export_lines"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) if isinstance(v, float) else (1, str(v)) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(spark_rows: list[tuple], expected: list[tuple], rel: float = 1e-9, label: str = "") -> None:
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), f"{label}: {len(got)} rows from Spark, {len(want)} expected"
    # Exact for everything but floats: sort on the non-float columns, then compare pairwise.
    def nonfloat(row):
        return tuple((0, "") if v is None else (1, str(v)) for v in row if not isinstance(v, float))

    got = sorted(got, key=lambda r: (nonfloat(r), _key(r)))
    want = sorted(want, key=lambda r: (nonfloat(r), _key(r)))
    for g, w in zip(got, want):
        assert len(g) == len(w), f"{label}: width differs"
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"{label}: {g} != {w}"
