"""Checkpoint folder resolution: the session's setting, a private folder in local mode, an error on a cluster."""

from __future__ import annotations

import pytest

from panelfit.session import checkpoint_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, directory=None):
        self.master = master
        self.directory = directory

    def getConf(self):
        return _Conf({})

    def getCheckpointDir(self):
        return self.directory

    def setCheckpointDir(self, path):
        self.directory = path


class _Session:
    """Stand-in exposing only what checkpoint_root reads."""

    def __init__(self, master, setting=None):
        self.conf = _Conf({"spark.checkpoint.dir": setting} if setting else {})
        self.sparkContext = _Context(master)


def test_uses_configured_folder():
    session = _Session("yarn", "hdfs:///shared/checkpoints/")
    assert checkpoint_root(session) == "hdfs:///shared/checkpoints"
    assert session.sparkContext.directory == "hdfs:///shared/checkpoints/"


def test_local_session_gets_private_folder():
    session = _Session("local[4]")
    root = checkpoint_root(session)
    assert session.sparkContext.directory == root


def test_cluster_without_setting_raises():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("spark://cluster:7077"))
