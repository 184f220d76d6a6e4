"""Shared fixtures: one local Spark session and the landed test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes from the
``TEST_DATA_DIR`` environment variable; tests that need those tables are skipped without it.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("windlytics-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="windlytics-ckpt-"))
    yield session
    session.stop()


def _data_root() -> str | None:
    return os.environ.get("TEST_DATA_DIR") or None


@pytest.fixture(scope="session")
def data_root():
    root = _data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_tables(data_root):
    """The smallest landed table set."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root):
    """The mid-size landed table set."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(data_root):
    """A copy of the tables with extra nulls, repeated rows and repeated keys, if present."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table set next to the test data")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="windlytics-test-")
