"""Shared fixtures for the Spark session and data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from inventmap.sources.warehouse import Warehouse
from tests.support import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Query planning, not data processing, dominates test runtime. The following settings reduce that overhead.
        .config("spark.driver.memory", "4g")
        .config("spark.default.parallelism", "3")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_DATA_SETS", "sf0.01").split(",")
)
def data_dir(request) -> str:
    """Return the directory containing all input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture
def data(tmp_path) -> DataFolder:
    """Return an empty data directory for test-specific input rows."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
