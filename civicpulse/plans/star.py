"""The requests as a star: one narrow fact table with shared dimension tables.

A dimension has one row per distinct combination of its columns, nulls included, and a number for each. Numbers are
kept in a register that only grows: a combination has the same number in every later load, and a number is never
given again, even if all requests with its combination have changed since.

The fact table, the dimensions and the registers are one version, committed after the last of them is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.plans.jobs import refresh_snapshot_with_exports
from civicpulse.workspace import commit_version, current_version, new_version_id, published_path

DIMENSIONS = {
    "agency": ["agency", "agency_name"],
    "complaint": ["complaint_type", "descriptor"],
    "place": ["incident_zip", "city", "borough", "community_board"],
    "channel": ["open_data_channel_type"],
    "status": ["status"],
}
FACT_COLUMNS = ["unique_key", "created_date", "closed_date"]

_SLICES = 1024


def number_rows(df: DataFrame, first: int, name: str) -> DataFrame:
    """``df``, whose rows are distinct, with numbers from ``first`` on in the column ``name``.

    Rows are dealt to slices by their hash and numbered within them, so no task sees them all, and the
    same rows always get the same numbers.
    """
    rows = df.withColumn("_slice", F.pmod(F.xxhash64(*df.columns), F.lit(_SLICES)))
    sizes = rows.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_slice", (F.sum("_size").over(Window.orderBy("_slice")) - F.col("_size")).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_slice").orderBy(*df.columns))
    numbered = rows.withColumn("_place", place).join(F.broadcast(starts), "_slice")  # one row per slice
    return numbered.select((F.col("_start") + F.col("_place") + (first - 1)).cast("long").alias(name), *df.columns)


def build_star_schema(spark: SparkSession, snapshot_path: str, lines_path: str, out_dir: str) -> DataFrame:
    """Refresh the snapshot with the export lines and publish it as a star under ``out_dir``; returns the fact table.

    Invalid export lines are quarantined by the refresh. Read the tables with :func:`read_star`.
    """
    refreshed = refresh_snapshot_with_exports(spark, snapshot_path, lines_path, f"{out_dir}/refresh")
    previous = published_path(spark, out_dir) if current_version(spark, out_dir) else None
    version = new_version_id()
    folder = f"{out_dir}/version={version}"
    facts = refreshed.select(*FACT_COLUMNS, *[F.struct(*columns).alias(name) for name, columns in DIMENSIONS.items()])
    for name, columns in DIMENSIONS.items():
        number, register = f"{name}_id", f"{folder}/registers/{name}"
        current = refreshed.select(*columns).distinct().select(F.struct(*columns).alias(name))
        known = _keyed(spark.read.parquet(f"{previous}/registers/{name}"), name) if previous else None
        new = current.join(known, name, "left_anti") if previous else current
        last = known.agg(F.max(number)).first()[0] or 0 if previous else 0
        new = number_rows(new.select(f"{name}.*"), last + 1, number)
        (new.unionByName(known.select(number, f"{name}.*")) if previous else new).write.parquet(register)
        # Written first, so that Spark knows the size when it picks the joins.
        numbers = _keyed(spark.read.parquet(register), name)
        numbers.join(current, name, "left_semi").select(number, f"{name}.*").write.parquet(f"{folder}/{name}")
        facts = facts.join(_keyed(spark.read.parquet(f"{folder}/{name}"), name), name)
    facts.select(*FACT_COLUMNS, *[f"{name}_id" for name in DIMENSIONS]).write.parquet(f"{folder}/requests")
    commit_version(spark, out_dir, version)
    return read_star(spark, out_dir, "requests")


def _keyed(table: DataFrame, name: str) -> DataFrame:
    """Numbers with their combinations as one struct; structs are equal if their nulls are at the same places."""
    return table.select(f"{name}_id", F.struct(*DIMENSIONS[name]).alias(name))


def read_star(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A table of the current star: ``requests`` or one of :data:`DIMENSIONS`."""
    return spark.read.parquet(f"{published_path(spark, out_dir)}/{table}")


def join_star(spark: SparkSession, out_dir: str) -> DataFrame:
    """The fact table joined back to all its dimensions."""
    tables = [read_star(spark, out_dir, name) for name in DIMENSIONS]
    facts = read_star(spark, out_dir, "requests")
    return reduce(lambda df, pair: df.join(pair[1], f"{pair[0]}_id"), zip(DIMENSIONS, tables), facts)
