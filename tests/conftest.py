"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from assay.session import build_session

    scratch = tempfile.mkdtemp(prefix="assay-tests-")
    session = build_session("local[4]", "assay-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="assay-case-")
