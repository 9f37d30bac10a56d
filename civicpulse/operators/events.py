"""Link reports of the same event: one topic, close in time, at one address or nearby.

Linked reports chain into events of any length, so events are the connected components of the links. The
reports themselves are never paired. All reports of one topic, place and calendar day are less than a
day apart and therefore belong together; such a *visit* stands for them from then on, with its
first and last time. However many reports a busy address gets, it has one visit a day.

Visits are linked in two ways:

- at one address, each visit to the one before, if at most a day lies between them;
- on a grid as wide as the distance limit, each place to the places in its own and the adjoining cells, on the
  same and the next day. A cell holds no more places than the ground has, whatever the number of reports.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions.expressions import longer_than
from civicpulse.operators.changes import dedupe_copies
from civicpulse.operators.components import connected_components
from civicpulse.workspace import keep_table

HOURS = 24  # as long as the calendar day that visits are built on


def _same_address(visits: DataFrame) -> DataFrame:
    """Links between visits to one address with at most a day between them."""
    in_order = Window.partitionBy("topic", "address").orderBy("first", "visit")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    rows = visits.where("address is not null").select(
        F.col("visit").alias("a"), F.lag("visit").over(in_order).alias("b"), F.max("last").over(earlier).alias("until"), "first"
    )
    return rows.where(~longer_than("until", "first", HOURS)).select("a", "b")


def _nearby(places: DataFrame, distance: float) -> DataFrame:
    """Links between places at most ``distance`` apart, on one day or with at most a day between them."""
    cell = [F.floor(F.col(c) / distance).alias(f"cell_{c}") for c in ("x", "y")]
    places = places.select("topic", "day", "x", "y", "visit", "first", "last", *cell)
    # Each pair of cells is looked at once: half of the adjoining cells on the same day, all of them on the next.
    steps = [(0, dx, dy) for dx, dy in product((-1, 0, 1), repeat=2) if (dx, dy) >= (0, 0)]
    steps += [(1, dx, dy) for dx, dy in product((-1, 0, 1), repeat=2)]
    step = F.explode(F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(s, ("days", "dx", "dy"))]) for s in steps]))
    looking = places.withColumn("step", step).select(
        "topic",
        F.date_add("day", F.col("step.days")).alias("day"),
        (F.col("cell_x") + F.col("step.dx")).alias("cell_x"),
        (F.col("cell_y") + F.col("step.dy")).alias("cell_y"),
        F.col("step.days").alias("days"),
        F.col("x").alias("from_x"),
        F.col("y").alias("from_y"),
        F.col("visit").alias("a"),
        F.col("last").alias("until"),
    )
    met = looking.join(places.withColumnRenamed("visit", "b"), ["topic", "day", "cell_x", "cell_y"])
    apart = [F.col("x") - F.col("from_x"), F.col("y") - F.col("from_y")]
    near = apart[0] * apart[0] + apart[1] * apart[1] <= distance * distance
    in_time = (F.col("days") == 0) | ~longer_than("until", "first", HOURS)
    return met.where(near & in_time & (F.col("a") != F.col("b"))).select("a", "b")


def link_reports(
    df: DataFrame,
    key: str = "unique_key",
    topic: str = "complaint_type",
    time: str = "created_date",
    address: str = "incident_address",
    x: str = "x_coordinate",
    y: str = "y_coordinate",
    distance: float = 1000.0,
) -> DataFrame:
    """``key``, ``event_id`` and ``reports``: the event of every report and its size.

    Two reports are linked if they have the same topic, are at most 24 hours apart, and have the same address or
    lie at most ``distance`` apart. ``event_id`` is the smallest key of the event. Copies of a key count
    once. A report without a topic, a time, or any place is an event of its own; coordinates that are not
    finite count as missing.
    """

    def finite(c: str) -> Column:
        return F.when(F.abs(F.col(c).cast("double")) < F.lit(float("inf")), F.col(c).cast("double"))

    placed = F.when(finite(x).isNotNull() & finite(y).isNotNull(), F.struct(finite(x).alias("x"), finite(y).alias("y")))
    reports = dedupe_copies(df.select(key, topic, time, address, x, y), key).select(
        F.col(key).alias("report"),
        F.col(topic).alias("topic"),
        F.to_date(time).alias("day"),
        F.col(time).alias("time"),
        F.col(address).alias("address"),
        placed["x"].alias("x"),
        placed["y"].alias("y"),
    )
    reports = keep_table(reports, "reports")
    where = ["topic", "day", "address", "x", "y"]
    visits = (
        reports.where("topic is not null and day is not null and (address is not null or x is not null)")
        .groupBy(*where)
        .agg(F.min("report").alias("smallest"), F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("n"))
    )
    # Links are shuffled many times, so they hold numbers instead of the reports' longer keys.
    visits = keep_table(visits.withColumn("visit", F.monotonically_increasing_id()), "visits")

    # Addresses that share a point count as one place there.
    point = Window.partitionBy("topic", "day", "x", "y")
    at_point = visits.where("x is not null").select(
        *["topic", "day", "x", "y"],
        F.col("visit").alias("own"),
        F.min("visit").over(point).alias("visit"),
        F.min("first").over(point).alias("first"),
        F.max("last").over(point).alias("last"),
    )
    links = (
        _same_address(visits)
        .unionByName(at_point.select(F.col("own").alias("a"), F.col("visit").alias("b")))
        .unionByName(_nearby(at_point.where("own = visit"), distance))
    )
    events = visits.join(connected_components(links).withColumnRenamed("node", "visit"), "visit", "left")
    events = events.withColumn("event", F.coalesce("component", "visit"))
    sizes = events.groupBy("event").agg(F.min("smallest").alias("event_id"), F.sum("n").alias("reports"))
    events = events.join(sizes, "event").select(*[F.col(c).alias(f"_{c}") for c in where], "event_id", "reports")
    same = [reports[c].eqNullSafe(events[f"_{c}"]) for c in where]
    return reports.join(events, same, "left").select(
        F.col("report").alias(key), F.coalesce("event_id", "report").alias("event_id"), F.coalesce("reports", F.lit(1)).alias("reports")
    )
