"""Shared fixtures: one local Spark session and the test-table folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1 (and the
small odd-rows copy); there is deliberately no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tillroll.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("Set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    # Tests run on one machine and must not see state of earlier runs, so a
    # fresh local folder stands in for the cluster's shared checkpoint folder.
    shared = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]", app_name="tillroll-tests", shuffle_partitions=8, extra_conf={"spark.checkpoint.dir": shared}
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(shared)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"
