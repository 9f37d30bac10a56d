"""Geographic hotspots: k-means clusters of request coordinates, per group, in parallel.

All groups (for example complaint types) are refined together. Each round is one
distributed pass over the points of the groups that still change: every point is matched
to the nearest of its group's centres, and each cluster's new centre is the mean of its
points. A group is done once none of its centres moves.

Points stay where they are. They are packed once into blocks, one row per group and part of a partition, so that a
round handles whole arrays and shuffles only the sums of each block. Centres are written to a table in the shared
folder, one row per group. That keeps the plan of every round short and tells Spark their size: it sends
them to the blocks unless there are very many groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.workspace import keep_table

_BLOCK_POINTS = 500_000  # points that a task gathers before it packs them


def _pack(points: DataFrame, group: str) -> DataFrame:
    """``group``, ``xs`` and ``ys``: the points ``_x``, ``_y`` of each group in blocks."""
    most = _BLOCK_POINTS

    def packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        coded = table.column(0).combine_chunks().dictionary_encode()
        of_group = coded.indices.to_numpy()
        order = np.argsort(of_group, kind="stable")
        ends = np.cumsum(np.bincount(of_group, minlength=len(coded.dictionary)))
        offsets = pa.array(np.append(0, ends), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(table.column(c).to_numpy()[order])) for c in (1, 2)]
        return pa.RecordBatch.from_arrays([coded.dictionary, *lists], names=[group, "xs", "ys"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= most:
                yield packed(waiting)
                waiting, size = [], 0
        if size:
            yield packed(waiting)

    doubles = T.ArrayType(T.DoubleType())
    schema = T.StructType([T.StructField(group, points.schema[group].dataType)]).add("xs", doubles).add("ys", doubles)
    return points.select(group, "_x", "_y").mapInArrow(pack, schema)


def _assigner(blocks: DataFrame, group: str, k: int) -> Callable[[DataFrame], DataFrame]:
    """A function of centres that matches each point to its nearest one (ties to the first).

    It returns one row per group: its centres ``cx``, ``cy``, and the number ``n`` and the means ``mx``, ``my`` of
    the points of each. A centre without points is its own mean. The expressions are built once for all rounds, as
    building them takes longer than a round over a small table.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            xs, ys, cx, cy = (batch.column(name) for name in ("xs", "ys", "cx", "cy"))
            rows = len(batch)
            row = np.repeat(np.arange(rows), xs.value_lengths().to_numpy())
            x, y = (c.flatten().to_numpy() for c in (xs, ys))
            n_centres = cx.value_lengths().to_numpy()
            known = np.arange(k) < n_centres[:, None]
            places = np.full((2, rows, k), np.inf)  # a group with fewer centres has none at the others
            places[0][known], places[1][known] = cx.flatten().to_numpy(), cy.flatten().to_numpy()
            nearest, least = np.zeros(len(x), np.int64), np.full(len(x), np.inf)
            for i in range(k):
                distance = (x - places[0, row, i]) ** 2 + (y - places[1, row, i]) ** 2
                closer = distance < least
                nearest[closer], least[closer] = i, distance[closer]
            cluster = row * k + nearest
            totals = [np.bincount(cluster, weights, rows * k) for weights in (x, y, None)]
            offsets = pa.array(np.arange(rows + 1) * k, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(total)) for total in totals]
            yield pa.RecordBatch.from_arrays([batch.column(0), cx, cy, *lists], names=[group, "cx", "cy", "sx", "sy", "n"])

    doubles = T.ArrayType(T.DoubleType())
    schema = T.StructType([T.StructField(group, blocks.schema[group].dataType)])
    for name in ("cx", "cy", "sx", "sy"):
        schema = schema.add(name, doubles)
    schema = schema.add("n", T.ArrayType(T.LongType()))
    totals = [F.sum(F.col(name)[i]).alias(f"{name}{i}") for name in ("sx", "sy", "n") for i in range(k)]
    first = [F.first(c).alias(c) for c in ("cx", "cy")]

    def listed(values: list[Column], name: str) -> Column:
        return F.slice(F.array(*values), 1, F.size("cx")).alias(name)

    def means(c: str) -> list[Column]:
        n = [F.col(f"n{i}") for i in range(k)]
        return [F.when(n[i] > 0, F.col(f"s{c}{i}") / n[i]).otherwise(F.get(f"c{c}", F.lit(i))) for i in range(k)]

    columns = [listed(means("x"), "mx"), listed(means("y"), "my"), listed([F.col(f"n{i}") for i in range(k)], "n")]

    def assign(centres: DataFrame) -> DataFrame:
        parts = blocks.join(centres.select(group, "cx", "cy"), group).mapInArrow(sums, schema)
        return parts.groupBy(group).agg(*first, *totals).select(group, "cx", "cy", *columns)

    return assign


def kmeans_by_group(
    df: DataFrame,
    group: str,
    x: str,
    y: str,
    k: int = 5,
    seed: int = 7,
    id_col: str = "unique_key",
    tolerance: float = 1e-6,
    max_rounds: int = 1000,
) -> DataFrame:
    """Cluster the points of every group into at most ``k`` clusters.

    Returns ``group, cluster_id, center_x, center_y, requests``. Starting centres are
    the ``k`` points of each group with the smallest hash of ``seed`` and ``id_col``
    (a repeatable choice); a cluster that loses all its points keeps its centre.
    Refinement runs until no centre moves by more than ``tolerance``; if that takes more
    than ``max_rounds`` it fails instead of returning unsettled clusters. Rows that share an
    id count once. Rows with a null, NaN or infinite coordinate, or a null group, are left out.
    """
    finite = [F.abs(F.col(c).cast("double")) < F.lit(float("inf")) for c in (x, y)]  # false for NaN and null too
    points = (
        df.where(finite[0] & finite[1] & F.col(group).isNotNull())
        .select(group, F.col(id_col).alias("_id"), F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
        .dropDuplicates(["_id"])
        .select(group, F.xxhash64(F.lit(seed), "_id").alias("_order"), "_x", "_y")
    )
    points = keep_table(points, "points")
    blocks = _pack(points, group).persist()
    try:
        order = Window.partitionBy(group).orderBy("_order", "_x", "_y")
        starts = points.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= k)
        starts = starts.groupBy(group).agg(F.sort_array(F.collect_list(F.struct("_rn", "_x", "_y"))).alias("_starts"))
        starts = starts.select(group, F.col("_starts._x").alias("cx"), F.col("_starts._y").alias("cy"), F.lit(True).alias("_moving"))
        centres = keep_table(starts, "centres")
        assign = _assigner(blocks, group, k)
        shifts = [F.zip_with(m, c, lambda a, b: F.abs(a - b)) for m, c in (("mx", "cx"), ("my", "cy"))]
        still = F.array_max(F.zip_with(*shifts, lambda dx, dy: dx + dy)) > tolerance
        moved_columns = [F.col(group), F.col("mx").alias("cx"), F.col("my").alias("cy"), still.alias("_moving")]
        for _ in range(max_rounds):
            moving = centres.where("_moving")
            if moving.isEmpty():
                break
            moved = assign(moving).select(*moved_columns)
            centres = keep_table(centres.where("not _moving").unionByName(moved).coalesce(8), "centres")
        else:
            raise RuntimeError(f"centres still move after {max_rounds} rounds")

        clusters = assign(centres).select(group, F.posexplode(F.arrays_zip("cx", "cy", "n")).alias("cluster_id", "_c"))
        result = clusters.select(
            group, "cluster_id", F.col("_c.cx").alias("center_x"), F.col("_c.cy").alias("center_y"), F.col("_c.n").alias("requests")
        )
        # Written to the shared folder so that the points can be released.
        return keep_table(result, "clusters")
    finally:
        blocks.unpersist()
