"""Scalar column expressions: percent strings, durations, time parts and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpulse.schema import UNDEFINED

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_percent(ratio: str | Column) -> Column:
    """Percent string of a ratio: ``0.2866`` becomes ``"28.66 %"``.

    ``format_number`` rounds half to even and, below 1000, adds no grouping
    separator, so shares print as two-decimal percentages.
    """
    return F.concat(F.format_number(_col(ratio) * 100, 2), F.lit(" %"))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock timestamp, floored.

    Built from the calendar date and the clock fields, which do not depend on the
    session time zone, so hours that a zone skips or repeats count like any others.
    """
    ts = _col(ts)
    clock = F.hour(ts) * F.lit(3600) + F.minute(ts) * F.lit(60) + F.second(ts)
    return F.unix_date(F.to_date(ts)).cast("long") * F.lit(SECONDS_PER_DAY) + clock


def longer_than(start: str | Column, end: str | Column, hours: float) -> Column:
    """Whether ``end`` is more than ``hours`` after ``start``, both wall-clock times."""
    return _col(end) - _col(start) > F.make_dt_interval(hours=F.lit(0), secs=F.lit(hours * 3600.0))


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds, each end cut to whole seconds first; null if either is null."""
    return (epoch_seconds(end) - epoch_seconds(start)).cast("long")


def duration_days(start: str | Column, end: str | Column) -> Column:
    """Unrounded duration in days (may be negative, null without both ends)."""
    return duration_seconds(start, end) / F.lit(float(SECONDS_PER_DAY))


def day_units(start: str | Column, end: str | Column) -> Column:
    """Duration in units of 0.0001 day, rounded half away from zero, as a long.

    ``round(s / 86400, 4)`` done in integers: ``sign(s) * ((|s| * 25 + 108) div 216)``,
    because 10000 / 86400 = 25 / 216. Integer arithmetic makes the rounding exact,
    so 108 seconds give 0.0013 day and -108 seconds give -0.0013.
    """
    s = duration_seconds(start, end)
    magnitude = F.abs(s) * 25 + 108
    whole = ((magnitude - F.pmod(magnitude, F.lit(216))) / F.lit(216)).cast("long")
    return (F.signum(s).cast("long") * whole).cast("long")


def days_from_units(units: str | Column) -> Column:
    """A 0.0001-day unit count as a double number of days."""
    return _col(units) / F.lit(10000.0)


def fixed4_text(units: str | Column) -> Column:
    """Text with four decimals of a non-negative unit count: 4 becomes ``"0.0004"``."""
    u = _col(units).cast("long")
    return F.concat(
        (F.floor(u / 10000)).cast("long").cast("string"),
        F.lit("."),
        F.lpad(F.pmod(u, F.lit(10000)).cast("string"), 4, "0"),
    )


def label_negative(units: str | Column, label: str = UNDEFINED) -> Column:
    """``label`` for a negative or null unit count, else the value as four-decimal text."""
    u = _col(units)
    return F.when(u.isNull() | (u < 0), F.lit(label)).otherwise(fixed4_text(u))


def rounded_ratio(a: str | Column, b: str | Column, scale: int = 2) -> Column:
    """``a / b`` rounded half away from zero; null when ``b`` is zero or either is null."""
    return F.round(F.try_divide(_col(a), _col(b)), scale)


_PARTS = {"year": F.year, "month": F.month, "hour": F.hour, "day": F.dayofmonth, "dayofweek": F.dayofweek}


def time_part(ts: str | Column, part: str) -> Column:
    """Calendar part of a wall-clock timestamp: ``year``, ``month`` (1-12), ``hour`` (0-23),
    ``day`` or ``dayofweek``; an int column."""
    try:
        fn = _PARTS[part]
    except KeyError as exc:
        raise ValueError(f"unknown time part {part!r}; expected one of {sorted(_PARTS)}") from exc
    return fn(_col(ts)).cast("int")
