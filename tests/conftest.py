"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``;
tests that read those tables are skipped when it is not set.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="feedyard-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("feedyard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoint)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_root() -> Path | None:
    value = os.environ.get("TEST_DATA_DIR")
    return Path(value) if value else None


@pytest.fixture(scope="session")
def test_data() -> Path:
    root = data_root()
    if root is None:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
