"""Shared fixtures: one local Spark session, the test-data folder, and a scratch folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from parley.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, named by TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="parley-tests-", dir="/tmp")
    session = build_session("local[4]", app="parley-tests", shuffle_partitions=8, checkpoint_dir=checkpoint)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
