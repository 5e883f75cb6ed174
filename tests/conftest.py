"""Shared fixtures: one local Spark session for the whole run, and the folder
of test tables named by TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from blendwatch.session import create_session

    scratch = tempfile.mkdtemp(prefix="run-tests-")
    session = create_session(
        "local[4]",
        app="blendwatch-tests",
        spark__sql__shuffle__partitions="8",
        spark__sql__warehouse__dir=os.path.join(scratch, "warehouse"),
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-case-")
