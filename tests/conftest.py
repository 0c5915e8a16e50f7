"""Shared Spark session and data locations for the tests."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from graphsync.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="graphsync-tests-")
    session = build_session("local[4]", shuffle_partitions=4, app_name="graphsync-tests",
                            extra={"spark.local.dir": scratch, "spark.driver.memory": "8g"})
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "ckpt"))
    yield session


@pytest.fixture(autouse=True)
def _release_cache(spark):
    yield
    spark.catalog.clearCache()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def table_dir():
    return tempfile.mkdtemp(prefix="graphsync-tables-")
