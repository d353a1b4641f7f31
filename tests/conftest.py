"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.session import build_session


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8"}
    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    if active is None:
        probe = build_session("tessera-tests", master="local[8]", conf=conf)
    else:
        probe = active
    if not probe.conf.get("spark.checkpoint.dir", None) and not probe.sparkContext.getCheckpointDir():
        # Only tests pick their own checkpoint folder, and only when the
        # environment names none.
        probe.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-tests-"))
    probe.sparkContext.setLogLevel("ERROR")
    yield probe


@pytest.fixture()
def scratch(tmp_path) -> str:
    """A fresh local folder for one test's outputs."""
    return str(tmp_path)
