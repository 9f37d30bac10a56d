"""Sentences, map tiles and the work list on small rows with odd values."""

from __future__ import annotations

from collections import Counter

from civicpulse.operators.sentences import sentence_use, standard_sentences
from civicpulse.operators.tiles import tile_counts
from civicpulse.operators.worklist import open_worklist
from civicpulse.plans.explore import SNAPSHOT_CUTOFF
from tests.rows import request, requests, ts


def test_sentences(spark):
    texts = {
        "Crew sent.  Crew SENT 12 times!\tSee v3.5 now": ["crew sent.", "crew sent # times!", "see v#.# now"],
        " Done.\r\nDONE. ": ["done."],
        "a. . b": ["a.", ".", "b"],
        " \n": [],
        "": [],
        "É 1 2.": ["É # #."],
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r[0]: r[1] for r in df.select("text", standard_sentences("text")).collect()} == texts


def test_sentence_shares(spark):
    descriptions = ["Fixed. Fixed.", "FIXED.", "", None, "Gone."]
    rows = [request(unique_key=str(k), agency_name=None, resolution_description=d) for k, d in enumerate(descriptions)]
    got = sorted(map(tuple, sentence_use(requests(spark, rows + rows[:1])).collect()))
    assert got == [(None, "fixed.", 2, 0.5), (None, "gone.", 1, 0.25)]


def test_tiles_add_up(spark):
    places = [(40.7 + k / 900, -73.9 - k / 700) for k in range(60)] + [(85.1, 0.0), (0.0, 180.0), (float("nan"), 0.0), (None, 0.0)]
    rows = [request(unique_key=str(k), latitude=a, longitude=b, complaint_type="AB"[k % 2]) for k, (a, b) in enumerate(places)]
    tiles = Counter()
    for zoom, x, y, kind, n in tile_counts(requests(spark, rows + rows[:5]), "complaint_type").collect():
        tiles[zoom, x, y, kind] = n
    for zoom in range(10, 18):
        assert sum(n for tile, n in tiles.items() if tile[0] == zoom) == 60
    for zoom in range(10, 17):
        above = Counter()
        for (z, x, y, kind), n in tiles.items():
            if z == zoom + 1:
                above[zoom, x // 2, y // 2, kind] += n
        assert above == Counter({tile: n for tile, n in tiles.items() if tile[0] == zoom})
    assert tiles[10, 301, 384, "A"] > 0


def test_older_requests_never_rank_lower(spark):
    rows = [
        request(unique_key=f"c{k}", created_date=ts("2022-01-01 00:00:00"), closed_date=ts(f"2022-01-{1 + k % 28:02d} 0{k % 7}:00:00"))
        for k in range(90)
    ]
    rows += [request(unique_key=f"o{k}", created_date=ts(f"2022-12-{k:02d} 03:30:00"), due_date=ts("2022-12-31 00:00:00.9")) for k in range(5, 32)]
    rows += [request(unique_key="alone", agency_name=None, created_date=ts("2022-12-31 00:00:00"))]
    work = {r["unique_key"]: r for r in open_worklist(requests(spark, rows), SNAPSHOT_CUTOFF).collect()}
    took = [(r["closed_date"] - r["created_date"]).total_seconds() for r in rows[:90]]
    for r in rows[90:117]:
        age = (SNAPSHOT_CUTOFF - r["created_date"]).total_seconds()
        got = work[r["unique_key"]]
        assert (got["age_days"], got["days_overdue"], got["compared"]) == (age / 86400, 1.0, 90)
        assert got["share_sooner"] == sum(t < age for t in took) / 90
    assert tuple(work["alone"])[3:] == (1.0, None, 0, None)
    assert len(work) == 28
