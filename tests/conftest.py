"""Shared fixtures: one local Spark session and the folder of the example tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from vaultline.config import configure


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("vaultline-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        # Local-mode settings: tiny partitions keep their own writer task, and the local
        # file system is listed from the driver.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.fail("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1")
    return path.rstrip("/")


@pytest.fixture(scope="session")
def small_tables(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd_tables(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture()
def scratch():
    """A new folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows_of(df, order=None):
    """Collected rows as plain tuples, sorted so that comparisons ignore order."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
