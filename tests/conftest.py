"""Shared fixtures for the Spark session and test data directories."""

import os
import time

import pytest

from tests import odd_tables
from trailhouse.session import build_session

# Timestamps collected from Spark use this process's time zone.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    """Path to the smallest generated dataset."""
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Path to a generated dataset large enough to evaluate estimates and models."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Path to edge-case tables with ties, duplicates, nulls and invalid values."""
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to empty tables."""
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tables(request) -> str:
    """Path to the dataset selected by indirect parametrization."""
    return request.getfixturevalue(request.param)


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"
