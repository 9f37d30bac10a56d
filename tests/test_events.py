"""Linked reports and connected components against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from civicpulse.operators.components import connected_components
from civicpulse.operators.events import link_reports
from civicpulse.plans import catalog
from tests.rows import request, requests, ts


def components(nodes, linked):
    """The smallest node that each node reaches."""
    parent = {node: node for node in nodes}

    def top(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in linked:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {node: top(node) for node in nodes}


def expected(rows):
    """Every pair of reports compared."""
    reports = {r["unique_key"]: r for r in rows}
    by_topic: dict = {}
    for r in sorted(reports.values(), key=lambda r: r["created_date"]):
        by_topic.setdefault(r["complaint_type"], []).append(r)
    linked = []
    for topic, group in by_topic.items():
        for i, a in enumerate(group):
            for b in group[i + 1 :]:
                if topic is None or b["created_date"] - a["created_date"] > dt.timedelta(hours=24):
                    break
                places = [p[c] for p in (a, b) for c in ("x_coordinate", "y_coordinate")]
                near = None not in places and (places[0] - places[2]) ** 2 + (places[1] - places[3]) ** 2 <= 1000**2
                if near or a["incident_address"] == b["incident_address"] is not None:
                    linked.append((a["unique_key"], b["unique_key"]))
    event = components(reports, linked)
    sizes: dict = {}
    for e in event.values():
        sizes[e] = sizes.get(e, 0) + 1
    return {key: (e, sizes[e]) for key, e in event.items()}


def check(spark, table, **options):
    rows = [r.asDict() for r in table.collect()]
    got = link_reports(table, **options).collect()
    want = expected(rows)
    assert len(got) == len(want)
    assert {r.unique_key: (r.event_id, r.reports) for r in got} == want
    return want


def test_events_match_all_pairs_on_tables(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        check(spark, catalog.requests_table(spark, folder))


def test_events_match_all_pairs_on_dense_rows(spark):
    # Made-up reports: few topics, days and places, so that chains, copies, missing values and exact limits occur.
    rnd = random.Random(11)
    start = ts("2020-02-27 00:00:00")
    rows = []
    for k in range(700):
        x, y = rnd.choice([(None, 5.0), (rnd.randrange(0, 9_000, 200) * 1.0, rnd.randrange(-4_000, 4_000, 200) * 1.0)])
        rows.append(
            request(
                unique_key=str(rnd.randrange(10**6)) if k % 50 else f"{k}",
                complaint_type=rnd.choice(["Noise", "noise", "Heat", None]),
                created_date=start + dt.timedelta(hours=rnd.randrange(0, 24 * 8, 6), microseconds=rnd.choice([0, 0, 1])),
                incident_address=rnd.choice([None, None, f"{rnd.randrange(60)} OAK STREET"]),
                x_coordinate=x,
                y_coordinate=y,
            )
        )
    rows = list({r["unique_key"]: r for r in rows}.values())
    want = check(spark, requests(spark, rows + rows[:30]))
    assert max(n for _, n in want.values()) > 5


def test_a_busy_address_is_one_visit_a_day(spark):
    # Made-up reports of one address: 20,000 within three days are one event.
    start = ts("2021-05-01 00:00:00")
    rows = [request(unique_key=f"{k:05d}", created_date=start + dt.timedelta(seconds=13 * k), incident_address="1 ELM") for k in range(20_000)]
    got = link_reports(requests(spark, rows)).groupBy("event_id", "reports").count().collect()
    assert [tuple(r) for r in got] == [("00000", 20_000, 20_000)]


def test_components_of_paths_stars_and_rings(spark):
    rnd = random.Random(5)
    links = [(i, i + 1) for i in range(100, 400)] + [(0, i) for i in range(500, 600)] + [(i, (i + 7) % 50 + 700) for i in range(700, 750)]
    links += [(rnd.randrange(1000, 1400), rnd.randrange(1000, 1400)) for _ in range(180)] + [(3, 3)]
    rnd.shuffle(links)
    got = connected_components(spark.createDataFrame([*links, (None, 1)], "a long, b long")).collect()
    linked = {node for a, b in links if a != b for node in (a, b)}
    assert {r.node: r.component for r in got} == components(linked, [(a, b) for a, b in links if a != b])
    assert len(got) == len(linked)
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []


def test_links_hold_numbers_instead_of_report_keys(spark, monkeypatch):
    from civicpulse.operators import events

    seen, components = [], events.connected_components
    monkeypatch.setattr(events, "connected_components", lambda links: seen.append(links.dtypes) or components(links))
    rows = [(f"r{i}", "Noise", dt.datetime(2022, 1, 1 + i, 12), "1 Elm St", None, None) for i in (2, 0, 1, 5)]
    columns = "unique_key string, complaint_type string, created_date timestamp_ntz, incident_address string, x_coordinate double, y_coordinate double"
    got = {tuple(r) for r in events.link_reports(spark.createDataFrame(rows, columns)).collect()}
    assert got == {("r0", "r0", 3), ("r1", "r0", 3), ("r2", "r0", 3), ("r5", "r5", 1)}
    assert seen == [[("a", "bigint"), ("b", "bigint")]]
