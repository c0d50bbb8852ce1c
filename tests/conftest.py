"""Shared fixtures for the Spark session and input data folders."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ratingloom.session import build_session
from tests.helpers import LARGE_DATA_CONF, settings, write_tables
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.log.level": "OFF",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    yield session
    session.stop()


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def untrained_dir(spark, tmp_path_factory) -> str:
    """Return a folder of edge-case tables with no valid training ratings."""
    tables = make_edge_case_tables() | {
        "ratings": [(1, None, 3.0, 1), (1, 100, float("nan"), 1)]
    }
    return write_tables(tmp_path_factory.mktemp("untrained"), **tables)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["default limits", "as if large"])
def either_route(request) -> None:
    """Run a test with the default thresholds and again with the large-data code paths forced."""
    if request.param == "as if large":
        request.getfixturevalue("as_if_large")
