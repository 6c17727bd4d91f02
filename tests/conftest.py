"""Shared fixtures: one local Spark session and the folder of test data sets.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and
``odd`` (a small copy with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from strata.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="strata-tests", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path) -> str:
    """A new folder for one test's outputs."""
    return str(tmp_path)
