"""Parquet readers and writers for request tables.

All readers pass a declared schema, so Spark never infers types and Parquet files
that lack a column (such as a cleaned table) are read with that column as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicpulse.schema import REQUEST_SCHEMA, normalize_name


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a Parquet table, under ``schema`` when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_requests(spark: SparkSession, path: str, schema: T.StructType = REQUEST_SCHEMA) -> DataFrame:
    """Scan request Parquet under the declared 41-column schema.

    A missing path raises at once (Spark's ``PATH_NOT_FOUND``), before any job runs.
    """
    return spark.read.schema(schema).parquet(path)


def read_padded(spark: SparkSession, path: str, schema: T.StructType = REQUEST_SCHEMA) -> DataFrame:
    """Read a narrower table (for example the 22-column cleaned one) under the full schema.

    Parquet resolves columns by name, so columns absent from the files come back as
    nulls, in the order of ``schema``.
    """
    return read_requests(spark, path, schema)


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename export headers such as ``Created Date`` to ``created_date``."""
    return df.toDF(*[normalize_name(c) for c in df.columns])


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at a new ``path`` (pass ``mode`` to append or replace).

    Jobs in this package publish versions with :func:`civicpulse.workspace.publish`
    instead, so that reruns replace the visible table without deleting anything.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
