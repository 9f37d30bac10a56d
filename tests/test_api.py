"""Smaller building blocks of the public API."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from civicpulse.operators.changes import latest_per_key
from civicpulse.operators.cleaning import drop_sparse, fill_strings
from civicpulse.operators.reshape import melt
from civicpulse.operators.sampling import sample_rows
from civicpulse.operators.stats import group_stats
from civicpulse.schema import normalize_name
from civicpulse.sources.tables import normalize_names


def test_header_names_become_snake_case(spark):
    assert normalize_name("X Coordinate (State Plane)") == "x_coordinate"
    assert normalize_name("Resolution Action Updated Date") == "resolution_action_updated_date"
    df = spark.createDataFrame([(1, 2)], "`Unique Key` int, `Created Date` int")
    assert normalize_names(df).columns == ["unique_key", "created_date"]


def test_drop_sparse_keeps_order_and_fill_touches_strings_only(spark):
    df = spark.createDataFrame(
        [("a", None, None, 1.0), ("b", None, "x", None), (None, "y", "z", 2.0), ("d", None, "w", 3.0)],
        "s string, mostly_null string, t string, d double",
    )
    kept, dropped = drop_sparse(df, 0.5)
    assert dropped == ["mostly_null"] and kept.columns == ["s", "t", "d"]
    filled = fill_strings(kept).collect()
    assert [r.s for r in filled] == ["a", "b", "Unspecified", "d"]
    assert [r.d for r in filled][1] is None


def test_group_stats_match_plain_python(spark):
    values = {"a": [1.0, 2.0, 4.0], "b": [5.0]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs] + [("a", None)], "k string, v double")
    out = {r.k: r for r in group_stats(df, "k", "v").collect()}
    mean = sum(values["a"]) / 3
    sd = math.sqrt(sum((x - mean) ** 2 for x in values["a"]) / 2)
    assert math.isclose(out["a"].avg, mean) and math.isclose(out["a"].stddev, sd)
    assert math.isclose(out["a"].coefficient_var, sd / mean)
    assert out["b"].stddev is None and out["b"].coefficient_var is None


def test_sampler_without_row_ids_is_bernoulli(spark):
    df = spark.range(20000)
    n = sample_rows(df, 0.25, seed=3).count()
    assert abs(n - 5000) <= 4 * math.sqrt(20000 * 0.25 * 0.75)


def test_latest_per_key_over_two_key_columns(spark):
    df = spark.createDataFrame(
        [("h1", "A", 1, 10), ("h1", "A", 2, 12), ("h1", "B", 1, 3), ("h2", "A", 1, 7)], "w string, a string, batch int, n int"
    )
    out = sorted(tuple(r) for r in latest_per_key(df, ["w", "a"], ["batch"]).collect())
    assert out == [("h1", "A", 2, 12), ("h1", "B", 1, 3), ("h2", "A", 1, 7)]


def test_melt_keeps_ids_and_casts_to_text(spark):
    df = spark.createDataFrame([(1, "x", 2.5)], "id int, a string, b double")
    out = [tuple(r) for r in melt(df, ["a", "b"], ids=["id"], as_text=True).collect()]
    assert out == [(1, "a", "x"), (1, "b", "2.5")]
    assert melt(df, ["a"]).where(F.col("value") == "x").count() == 1
