"""Column expressions: percent strings, durations, labels, time parts."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicpulse.functions import day_units, days_from_units, duration_seconds, format_percent, label_negative, rounded_ratio
from tests.rows import ts


def test_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 800), (3, 800), (3, 40), (0, 5)], "n long, d long")
    got = [r[0] for r in df.select(format_percent(F.col("n") / F.col("d"))).collect()]
    assert got == ["0.12 %", "0.38 %", "7.50 %", "0.00 %"]


def test_duration_cuts_each_end_to_whole_seconds(spark):
    df = spark.createDataFrame(
        [(ts("2021-01-01 00:00:00.9"), ts("2021-01-01 00:00:05"))], "a timestamp_ntz, b timestamp_ntz"
    )
    row = df.select(duration_seconds("a", "b").alias("s"), days_from_units(day_units("a", "b")).alias("d")).first()
    assert row.s == 5
    assert row.d == 0.0001


def test_duration_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Across a daylight-saving change: wall-clock difference, not elapsed zone time.
        df = spark.createDataFrame(
            [(ts("2021-03-14 01:30:00"), ts("2021-03-14 03:30:00"))], "a timestamp_ntz, b timestamp_ntz"
        )
        assert df.select(duration_seconds("a", "b")).first()[0] == 7200
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rounding_to_four_decimals_is_half_away_from_zero(spark):
    base = ts("2021-01-01 00:00:00")
    df = spark.createDataFrame(
        [(base, ts("2021-01-01 00:01:48")), (ts("2021-01-01 00:01:48"), base)], "a timestamp_ntz, b timestamp_ntz"
    )
    got = [r[0] for r in df.select(days_from_units(day_units("a", "b"))).collect()]
    assert got == [0.0013, -0.0013]


def test_durations_before_1970_floor_each_end(spark):
    df = spark.createDataFrame(
        [(ts("1900-01-01 00:00:00"), ts("1900-01-01 00:00:10.5"))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(duration_seconds("a", "b")).first()[0] == 10


def test_label_negative_and_ratio(spark):
    df = spark.createDataFrame([(-1,), (4,), (None,), (123456,)], "u long")
    assert [r[0] for r in df.select(label_negative("u")).collect()] == ["Undefined", "0.0004", "Undefined", "12.3456"]
    z = spark.createDataFrame([(1.0, 0.0), (2.8284, 1.0)], "a double, b double")
    assert [r[0] for r in z.select(rounded_ratio("a", "b")).collect()] == [None, 2.83]
