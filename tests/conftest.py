"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kithgraph import settings
from kithgraph.session import session_builder
from tests.network import generate_edge_case_tables, write_tables

# Low thresholds let a few dozen rows exercise every code path meant for large, skewed tables.
LOW_THRESHOLD_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 3,
    settings.HOT_KEY_ROWS.key: 20,
    settings.LONG_LIST_IDS.key: 9,
    settings.SLICE_IDS.key: 4,
    settings.HUB_FRIENDS.key: 4,
    settings.RESTLESS_STEPS.key: 1,
    settings.TASK_LINKS.key: 25,
    settings.BROADCAST_ROWS.key: 3,
    settings.RECOUNT_PERCENT.key: 10_000,
    settings.COMPACT_AFTER.key: 2,
    settings.BUCKET_BYTES.key: 1,
    settings.KEPT_VERSIONS.key: 1,
}


def get_test_data_dir(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Session with default tuning and a non-UTC time zone to expose time zone dependencies."""
    session = (
        session_builder("kithgraph tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Session with low size thresholds that force salted joins and list slicing."""
    session = spark.newSession()
    for key, value in LOW_THRESHOLD_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session", params=["spark", "cramped"])
def either_session(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test with both the default and low-threshold sessions. Results must match."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the provided dataset with about 250 users."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to the provided dataset with about 2,500 users, enough to test estimates and models."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to the provided dataset with about 25,000 users."""
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def dirty_dir() -> str | None:
    """Path to the provided dataset with nulls and duplicate rows and keys, or None if missing."""
    return get_test_data_dir("odd") if Path(get_test_data_dir("odd")).exists() else None


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to generated edge-case tables with hubs, duplicates, nulls, ties and malformed text."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
