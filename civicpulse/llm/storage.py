"""Intermediate tables of the operators, kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from civicpulse.workspace import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/civicpulse/llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder, in one folder per value of ``partition_by`` if given, and read it back.

    Later steps then start from files that outlive any executor, instead of repeating or
    losing the work behind ``df``.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").partitionBy(*[partition_by] if partition_by else []).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
