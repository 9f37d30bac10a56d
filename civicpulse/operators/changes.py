"""Keyed tables: de-duplication, latest version per key, change-feed merges.

All of these are one aggregation keyed by the table key. ``max`` over a struct whose
first fields are the ordering columns picks the latest version per key and is
combined partially in the map tasks, so a key that receives a large share of all
changes collapses to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe_copies(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are exact copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[str], payload: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` columns (compared in order).

    Returns ``key``, the ``order`` columns and the ``payload`` columns (default: all
    others). Rows equal in every order column are broken by the payload, so the
    result is deterministic whatever the partitioning.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = list(order)
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in payload])
    latest = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return latest.select(
        *keys,
        *[F.col(f"_latest._o{i}").alias(c) for i, c in enumerate(order)],
        *[F.col(f"_latest.{c}").alias(c) for c in payload],
    )


def latest_changes(changes: DataFrame, key: str = "unique_key") -> DataFrame:
    """Latest change per key by ``change_ts`` then ``change_id``; repeated deliveries count once."""
    return latest_per_key(changes, key, ["change_ts", "change_id"])


def apply_changes(
    snapshot: DataFrame,
    changes: DataFrame,
    key: str = "unique_key",
    updatable: Sequence[str] = ("status", "closed_date", "resolution_description", "resolution_action_updated_date"),
    delete_op: str = "delete",
) -> tuple[DataFrame, DataFrame]:
    """Merge a change feed into a snapshot; returns ``(merged, quarantined_changes)``.

    - Snapshot copies of a key collapse to one row.
    - Each key's latest change wins. A delete removes the key; an upsert replaces the
      ``updatable`` columns with the change's values, nulls included.
    - Changes for keys not in the snapshot create nothing; all their (de-duplicated)
      changes are returned as the quarantine.

    Both sides are aggregated by ``key``, so the join reuses that partitioning and
    adds no extra shuffle of the snapshot.
    """
    base = dedupe_copies(snapshot, key)
    latest = latest_changes(changes, key)
    renamed = latest.select(
        F.col(key).alias("_ckey"), F.col("op").alias("_op"), *[F.col(c).alias(f"_new_{c}") for c in updatable]
    )
    joined = base.join(renamed, base[key] == renamed["_ckey"], "left")
    merged = joined.where(F.col("_op").isNull() | (F.col("_op") != delete_op)).select(
        *[
            F.when(F.col("_op").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            if c in updatable
            else F.col(c)
            for c in snapshot.columns
        ]
    )
    unknown = latest.select(key).join(base.select(key), key, "left_anti")
    quarantine = changes.dropDuplicates(["change_id"]).join(unknown, key, "left_semi")
    return merged, quarantine


def refresh_snapshot(snapshot: DataFrame, fresh: DataFrame, key: str = "unique_key") -> DataFrame:
    """Union of a snapshot and fresh rows, one row per key; a fresh row replaces the snapshot's.

    ``fresh`` must already hold one row per key. Done as a single aggregation by key
    over the union, tagging fresh rows with a higher priority.
    """
    cols = snapshot.columns
    tagged = snapshot.select(*cols, F.lit(0).alias("_priority")).unionByName(
        fresh.select(*cols, F.lit(1).alias("_priority"))
    )
    return latest_per_key(tagged, key, ["_priority"], [c for c in cols if c != key]).select(*cols)


def row_hashes(columns: Sequence[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row's ``columns``; rows that differ share both with a chance of 2^-128."""
    values = [F.col(c) for c in columns]
    # Spark's hash skips null fields, so the positions of the nulls are hashed too.
    nulls = F.concat(*[F.when(v.isNull(), F.lit("1")).otherwise(F.lit("0")) for v in values])
    row = F.struct(*values)
    return F.xxhash64(F.lit(1), nulls, row), F.xxhash64(F.lit(2), nulls, row)


def compare_snapshots(before: DataFrame, after: DataFrame, group: str, key: str = "unique_key") -> DataFrame:
    """``group, requests_before, added, removed, changed, requests_after`` between two versions of a keyed table.

    Every key is compared in all columns, two nulls being equal. ``removed`` counts under the group a key had
    before, ``added`` and ``changed`` under the one it has after. Copies of a key count once. Rows are compared by
    :func:`row_hashes`, so only keys, groups and hashes are shuffled.
    """
    first, second = row_hashes(before.columns)

    def side(df: DataFrame, name: str) -> DataFrame:
        row = F.struct(F.col(group).alias("group"), first.alias("first"), second.alias("second"))
        other = F.lit(None).cast("struct<group: string, first: bigint, second: bigint>")
        return df.select(key, *[(row if name == c else other).alias(c) for c in ("before", "after")])

    keys = side(before, "before").unionByName(side(after.select(*before.columns), "after"))
    keys = keys.groupBy(key).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    new, gone = F.col("before").isNull(), F.col("after").isNull()

    def count(condition: Column, name: str) -> Column:
        return F.when(condition, 1).otherwise(0).alias(name)

    names = ["requests_before", "added", "removed", "changed", "requests_after"]
    never = F.lit(False)
    was = [~new, never, gone, never, never]
    has = [never, new, never, ~new & (F.col("before") != F.col("after")), ~gone]
    sides = [
        F.struct(F.col(f"{side}.group").alias(group), *[count(c, n) for c, n in zip(conditions, names)])
        for side, conditions in (("before", was), ("after", has))
    ]
    parts = F.filter(F.array(F.when(~new, sides[0]), F.when(~gone, sides[1])), lambda part: part.isNotNull())
    return keys.select(F.inline(parts)).groupBy(group).agg(*[F.sum(n).alias(n) for n in names])


def duplicate_keys(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Keys with two or more rows: ``key, copies, identical``.

    ``identical`` is true when all the key's rows are equal in ``columns`` (default all),
    two nulls counting as equal. Each row is reduced to two independent 64-bit hashes
    and a key's rows are equal when both hashes have min == max. Only fixed-width
    values are aggregated, so Spark uses a partial hash aggregate (no sort), and a key
    with a huge number of copies collapses in the map tasks. Rows that differ are
    reported identical only if both hashes collide, a chance of about 2^-128.
    """
    columns = list(columns) if columns is not None else df.columns
    first, second = row_hashes(columns)
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(first).alias("_lo1"),
            F.max(first).alias("_hi1"),
            F.min(second).alias("_lo2"),
            F.max(second).alias("_hi2"),
        )
        .where(F.col("copies") >= 2)
        .select(key, "copies", ((F.col("_lo1") == F.col("_hi1")) & (F.col("_lo2") == F.col("_hi2"))).alias("identical"))
    )
