"""Sampling, approximate aggregates, clusters and the resolution model."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from civicpulse.operators.clustering import kmeans_by_group
from civicpulse.operators.forecasting import forecast_daily_counts
from civicpulse.plans import catalog, explore


def test_sample_is_repeatable_and_within_bounds(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        a = catalog.sample_requests(spark, folder)
        b = catalog.sample_requests(spark, folder)
        n = catalog.requests_table(spark, folder).count()
        rows_a = sorted(map(str, a.collect()))
        assert rows_a == sorted(map(str, b.collect()))
        assert abs(len(rows_a) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
        other = catalog.sample_requests(spark, folder, seed=43)
        assert sorted(map(str, other.collect())) != rows_a


def test_sample_does_not_depend_on_files(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/service_requests.parquet")
    samples = []
    for parts in (1, 3, 10):
        raw.repartition(parts).write.parquet(f"{scratch}/{parts}/service_requests.parquet")
        samples.append(sorted(map(str, catalog.sample_requests(spark, f"{scratch}/{parts}").collect())))
    assert samples[0] and samples[0] == samples[1] == samples[2]


def test_approx_distinct_within_five_percent(spark, odd_dir):
    raw = catalog.requests_table(spark, odd_dir)
    exact = {r[0]: r[1] for r in raw.groupBy("agency_name").agg(F.count_distinct("incident_zip")).collect()}
    for r in explore.approx_distinct_zips_by_agency(raw).collect():
        assert abs(r.approx_zips - exact[r.agency_name]) <= 0.05 * exact[r.agency_name] + 1


def test_approx_quantiles_within_rank_bound(spark, odd_dir):
    raw = catalog.requests_table(spark, odd_dir)
    days = explore.closed_with_days(raw).select("agency_name", "days").collect()
    groups: dict = {}
    for name, d in days:
        groups.setdefault(name, []).append(d)
    for r in explore.approx_resolution_quantiles(raw).collect():
        values = sorted(groups[r.agency_name])
        n = len(values)
        assert r.durations == n
        for q, got in ((0.5, r.median_days), (0.9, r.p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def _lloyd(points, centres, rounds):
    for _ in range(rounds):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        nearest = d.argmin(axis=1)
        for c in range(len(centres)):
            members = points[nearest == c]
            if len(members):
                centres[c] = members.mean(axis=0)
    return centres


def test_kmeans_matches_plain_lloyd_iterations(spark):
    rng = np.random.default_rng(0)
    rows = []
    for g, offset in (("Noise", 0.0), ("Heat", 1000.0)):
        for i, (cx, cy) in enumerate([(0, 0), (100, 100), (0, 100)]):
            for j in range(30):
                x, y = rng.normal(cx + offset, 5), rng.normal(cy, 5)
                rows.append((f"{g}-{i}-{j}", g, float(x), float(y)))
    rows.append(("missing", "Noise", None, 1.0))
    rows.append(("not-a-number", "Noise", float("nan"), 1.0))
    df = spark.createDataFrame(rows, "unique_key string, complaint_type string, x double, y double")
    out = kmeans_by_group(df, "complaint_type", "x", "y", k=3)
    got = {(r.complaint_type, r.cluster_id): (r.center_x, r.center_y, r.requests) for r in out.collect()}
    starts = (
        df.where(F.col("x").isNotNull() & ~F.isnan("x"))
        .withColumn("_h", F.xxhash64(F.lit(7), "unique_key"))
        .orderBy("complaint_type", "_h", "x", "y")
        .collect()
    )
    for g in ("Noise", "Heat"):
        pts = np.array([(r.x, r.y) for r in rows_of(df, g)])
        init = np.array([(r.x, r.y) for r in starts if r.complaint_type == g][:3])
        want = _lloyd(pts, init.copy(), 100)
        for c in range(3):
            assert np.allclose(got[(g, c)][:2], want[c], atol=1e-6)
        assert sum(got[(g, c)][2] for c in range(3)) == 90


def test_kmeans_rounds_shuffle_sums_instead_of_points(spark, capsys):
    from civicpulse.operators.clustering import _assigner, _pack
    from civicpulse.workspace import keep_table

    points = spark.range(2_000_000).selectExpr("concat('type ', id % 3) as g", "double(id % 3 + id % 7 * 100) as _x", "double(0) as _y")
    starts = spark.createDataFrame([(f"type {i}", [0.0, 1000.0, 250.0], [0.0, 0.0, 0.0]) for i in range(3)], "g string, cx array<double>, cy array<double>")
    assigned = _assigner(_pack(points, "g"), "g", 4)(keep_table(starts, "centres"))
    assigned.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1
    got = {r.g: r for r in assigned.collect()}
    assert sum(sum(r.n) for r in got.values()) == 2_000_000
    for i in range(3):
        r = got[f"type {i}"]
        # 0 and 100 are nearest to the first centre, 200 to 600 to the third; the second has none and stays.
        assert len(r.mx) == 3 and r.n[1] == 0 and r.mx[1] == 1000.0
        assert abs(r.mx[0] - (i + 50)) < 0.01 and abs(r.mx[2] - (i + 400)) < 0.01


def rows_of(df, group):
    return df.where((F.col("complaint_type") == group) & F.col("x").isNotNull() & ~F.isnan("x")).collect()


def _invented_requests(spark, rows):
    """Requests made up for the test: key, complaint type and days until closed, or None while open."""
    start = dt.datetime(2022, 3, 1, 9)
    full = [
        (key, "A", "Agency", kind, "BRONX", "PHONE", start, days and start + dt.timedelta(days=days), "Closed" if days else "Open")
        for key, kind, days in rows
    ]
    names = "unique_key string, agency string, agency_name string, complaint_type string, borough string, "
    times = "open_data_channel_type string, created_date timestamp, closed_date timestamp, status string"
    return spark.createDataFrame(full, names + times)


def test_lower_median_matches_sorting(spark):
    import random

    from civicpulse.operators.quantiles import lower_median

    rnd = random.Random(4)
    rows = []
    for g in ["a", "b", None]:
        for _ in range(rnd.randint(1, 60)):
            rows.append((g, rnd.randint(-200000, 900000) / 86400))
    rows.append(("c", None))
    rows += [("d", 1.5), ("d", 1.5), ("d", 0.25), ("d", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in lower_median(df, ["g"], "v").collect()}
    groups: dict = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    want = {g: sorted(vs)[math.ceil(len(vs) / 2) - 1] for g, vs in groups.items()}
    assert got == want


def test_canonical_agency_names(spark):
    from civicpulse.plans.explore import canonical_agencies

    # Spellings made up for the test: a mis-decoded apostrophe, extra blanks and a tie.
    names = ["Mayorâ€™s  Office ", "Mayor’s Office", "Office", None, "B", "A"]
    rows = list(zip(["may", "MAY", " MAY ", "MAY", "X", "X"], names))
    df = spark.createDataFrame([(str(i), a, n) for i, (a, n) in enumerate(rows)], "unique_key string, agency string, agency_name string")
    got = [tuple(r)[1:] for r in canonical_agencies(df).orderBy("unique_key").collect()]
    assert got == [("MAY", "Mayor’s Office")] * 4 + [("X", "A")] * 2


def test_requests_of_a_large_agency_are_not_shuffled_together(spark, capsys):
    from civicpulse.plans.explore import canonical_agencies

    rows = spark.range(2_000_000).selectExpr("string(id) as unique_key", "if(id % 10 = 0, 'b', 'a') as agency", "'Office' as agency_name")
    canonical_agencies(rows).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_forecast_beats_the_same_weekday_last_year(spark):
    # Made-up requests: weekday, season and a step in the level, with counts that scatter around them.
    rnd = random.Random(9)
    first, cutoff = dt.date(2019, 1, 1), dt.date(2022, 7, 1)
    actual, rows = {}, []
    for agency, level in (("A", 12), ("B", 3), (None, 1)):
        for d in range((cutoff - first).days + 90):
            day = first + dt.timedelta(days=d)
            mean = level * (1.3 if day.weekday() < 5 else 0.4) * (1 + 0.4 * math.sin(2 * math.pi * d / 365.25)) * (1 + 0.3 * (d > 700))
            actual[agency, day] = n = sum(rnd.random() < mean / 60 for _ in range(60))
            rows += [(f"{agency}-{d}-{k}", agency, dt.datetime.combine(day, dt.time(rnd.randrange(24)))) for k in range(n)]
    table = spark.createDataFrame(rows + rows[:50], "unique_key string, agency_name string, created_date timestamp_ntz")
    ahead = forecast_daily_counts(table, cutoff, 90).collect()
    assert {(r.agency_name, r.day) for r in ahead} == {key for key in actual if key[1] >= cutoff}
    error = sum((r.requests - actual[r.agency_name, r.day]) ** 2 for r in ahead)
    last_year = sum((actual[r.agency_name, r.day - dt.timedelta(days=364)] - actual[r.agency_name, r.day]) ** 2 for r in ahead)
    assert error < 0.75 * last_year
    assert sum(r.low <= actual[r.agency_name, r.day] <= r.high for r in ahead) > 0.8 * len(ahead)
    assert forecast_daily_counts(table.limit(0), cutoff).collect() == []
