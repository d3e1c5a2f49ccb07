"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoptrail.settings import session_settings
from shoptrail.sources.workspace import RunFolder
from tests import awkward
from tests.support import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("shoptrail-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Tests run thousands of jobs too short to benefit from the C2 JIT or call-site capture.
        .config(
            "spark.driver.extraJavaOptions", "-XX:TieredStopAtLevel=1 -XX:+UseSerialGC"
        )
        .config("spark.driver.defaultJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the sample dataset with 3,000 events."""
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to the sample dataset with 30,000 events, enough to evaluate a model."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to the sample dataset with 300,000 events, needed to measure weak signals."""
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small input tables that cover edge cases."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to an empty version of every input table."""
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture
def out(tmp_path: Path) -> RunFolder:
    return RunFolder(str(tmp_path / "run"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force small tables through the code paths used for large data."""
    with session_settings(spark, LARGE_DATA_CONF):
        yield
