"""Where jobs keep intermediate and output data.

Outputs are published as versions, never overwritten in place: a rerun writes a new
version and commits it, and readers see the latest committed one. The library never
deletes files; retiring old versions is left to the storage's retention policy.

Jobs that must write (cleaned tables, reports, stream state) work under one shared
folder: the one the cluster names in ``spark.checkpoint.dir``. On a cluster that folder
is on shared storage, so a lost executor or a restarted driver finds everything again.
Only a local-mode session without the setting gets a fresh temporary folder, which
is then recorded as its checkpoint directory.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Version of the folder layout under the shared folder. State written by an older
# layout (for example a stream checkpoint whose outputs were stored differently) is
# never resumed by a newer one.
LAYOUT_VERSION = "v4"


# Folders made for local sessions without a configured checkpoint directory, per application.
_LOCAL_FOLDERS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder of this session (``spark.checkpoint.dir``).

    If the setting is missing and the session runs in local mode, one fresh folder is
    made under the system temporary directory for the application and used as its
    checkpoint directory. A cluster session without the setting is an error: a
    machine-local folder would not survive the loss of the machine.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    if sc.applicationId in _LOCAL_FOLDERS:
        return _LOCAL_FOLDERS[sc.applicationId]
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; set it to a folder on shared storage for cluster jobs")
    folder = tempfile.mkdtemp(prefix="civicpulse-")
    sc.setCheckpointDir(folder + "/rdd-checkpoints")
    _LOCAL_FOLDERS[sc.applicationId] = folder
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable directory to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, under the shared folder.

    The same job over the same inputs always gets the same folder, so a rerun
    replaces its earlier outputs and a restarted stream finds its checkpoint.
    """
    digest = hashlib.sha1("\0".join(os.path.abspath(p) if "://" not in p else p for p in inputs).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/civicpulse/{LAYOUT_VERSION}/{job}/{digest}"


def new_version_id() -> str:
    """A version name that sorts by creation time and is unique across writers."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _filesystem(spark: SparkSession, path: str):
    """The Hadoop FileSystem of ``path`` and the path object, for metadata operations."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def publish(df: DataFrame, table_dir: str, *, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_dir`` and make it current.

    The data goes to ``<table_dir>/version=<id>`` first. Only when that write has
    finished is an empty commit marker ``<table_dir>/_commits/<id>`` created (an
    exclusive create), and readers only see committed versions. A run stopped halfway
    therefore leaves no partial table visible, and the previous version stays readable
    until the new one commits. Old versions are kept; removing them is left to the
    table's retention policy.
    """
    version = new_version_id()
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_dir}/version={version}")
    commit_version(df.sparkSession, table_dir, version)
    return version


def commit_version(spark: SparkSession, table_dir: str, version: str) -> None:
    """Make the finished folder ``<table_dir>/version=<version>``, of one table or of many, the current one."""
    fs, marker = _filesystem(spark, f"{table_dir}/_commits/{version}")
    fs.create(marker, False).close()


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """The latest committed version of a published table, or None if there is none."""
    fs, commits = _filesystem(spark, f"{table_dir}/_commits")
    if not fs.exists(commits):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(commits)]
    names = [n for n in names if not n.startswith(".")]
    return max(names) if names else None


def published_path(spark: SparkSession, table_dir: str) -> str:
    """Folder of the current committed version of a published table."""
    version = current_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return f"{table_dir}/version={version}"


def read_published(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """Read the current committed version of a table written by :func:`publish`."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(published_path(spark, table_dir))


def subfolders(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``folder`` starting with ``prefix`` (empty if none)."""
    fs, path = _filesystem(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory() and st.getPath().getName().startswith(prefix))


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a new place in the shared folder and read it back.

    What follows starts from files that outlive any executor, and from a short plan.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/civicpulse/{LAYOUT_VERSION}/steps/{name}-{new_version_id()}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
