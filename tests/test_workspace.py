"""Choosing the shared folder when a session has no checkpoint directory set."""

from __future__ import annotations

import pytest

from civicpulse import workspace


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


_APPS = iter(range(1_000_000))


class _Context:
    def __init__(self, master, conf=None):
        self.master = master
        self.applicationId = f"app-{next(_APPS)}"
        self._conf = _Conf(conf or {})
        self.checkpoint = None

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, folder):
        self.checkpoint = folder + "/uuid"


class _Session:
    def __init__(self, master, conf=None):
        self.sparkContext = _Context(master, conf)
        self.conf = _Conf({})


def test_configured_folder_is_used():
    session = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs:///shared/ckpt/"})
    assert workspace.shared_dir(session) == "hdfs:///shared/ckpt"


def test_local_session_gets_one_stable_folder():
    session = _Session("local[4]")
    first = workspace.shared_dir(session)
    assert workspace.shared_dir(session) == first
    assert session.sparkContext.getCheckpointDir().startswith(first)


def test_cluster_session_without_setting_fails():
    with pytest.raises(RuntimeError):
        workspace.shared_dir(_Session("yarn"))


def test_job_folders_are_stable_per_input():
    session = _Session("spark://c:7077", {"spark.checkpoint.dir": "/shared"})
    a = workspace.job_dir(session, "clean", "/data/x.parquet")
    assert a == workspace.job_dir(session, "clean", "/data/x.parquet")
    assert a != workspace.job_dir(session, "clean", "/data/y.parquet")


def test_published_tables_are_compressed_with_zstd(spark, scratch):
    from pathlib import Path

    from civicpulse.workspace import publish

    publish(spark.range(10), f"{scratch}/table")
    files = [p.name for p in Path(scratch).glob("table/version=*/*.parquet")]
    assert files and all(name.endswith(".zstd.parquet") for name in files)
