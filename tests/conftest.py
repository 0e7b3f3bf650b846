"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.odd_tables import EdgeCaseTableGenerator, write_tables
from tests.support import (
    FORCE_LARGE_DATA_CONF,
    NO_AUTOMATIC_BROADCAST,
    session_settings,
)
from tripflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tripflow-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return EdgeCaseTableGenerator(seed=1).all()


@pytest.fixture(scope="session")
def odd_dir(spark, odd_tables, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture
def no_automatic_broadcast(spark):
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        yield


@pytest.fixture
def everything_is_large(spark):
    with session_settings(spark, FORCE_LARGE_DATA_CONF):
        yield
