"""Counts per web map tile at several zoom levels."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LATITUDE = 85.0


def tile_of(latitude: str, longitude: str, zoom: int) -> tuple[Column, Column]:
    """Column and row of the Web Mercator tile that holds a point; tile 0/0 is in the north-west."""
    n, p = F.lit(float(2**zoom)), F.radians(latitude)
    x = F.floor(n * (F.col(longitude) + 180) / 360)
    y = F.floor(n * (1 - F.ln(F.tan(p) + 1 / F.cos(p)) / math.pi) / 2)
    return x.cast("int"), y.cast("int")


def tile_counts(
    df: DataFrame,
    group: str,
    name: str = "requests",
    zooms: range = range(10, 18),
    latitude: str = "latitude",
    longitude: str = "longitude",
    key: str = "unique_key",
) -> DataFrame:
    """``zoom, tile_x, tile_y``, ``group`` and the number of rows there, for every zoom level of ``zooms``.

    Rows without a place, or too close to the poles for such maps, are left out; copies of a key count once.
    Rows are counted at the deepest zoom only. Four tiles make up one tile of the zoom before, so the other
    levels add up those counts.
    """
    placed = df.where(
        F.col(latitude).between(-MAX_LATITUDE, MAX_LATITUDE) & (F.col(longitude) >= -180) & (F.col(longitude) < 180)
    )
    deepest = zooms[-1]
    x, y = tile_of(latitude, longitude, deepest)
    points = placed.select(key, x.alias("x"), y.alias("y"), group).distinct()
    counts = points.groupBy("x", "y", group).agg(F.count(F.lit(1)).alias(name))
    levels = counts.withColumn("zoom", F.explode(F.array(*[F.lit(z) for z in zooms])))
    width = F.pow(F.lit(2), F.lit(deepest) - F.col("zoom"))
    tiles = [F.floor(F.col(c) / width).cast("int").alias(f"tile_{c}") for c in ("x", "y")]
    return levels.select("zoom", *tiles, group, name).groupBy("zoom", "tile_x", "tile_y", group).agg(F.sum(name).alias(name))
