"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from storelytics import build_session
from tests.stores import small_store, random_dirty_store, write_store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Use a time zone with daylight saving time to verify that no result depends on it.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Return the path to a realistic store dataset with 1,500 customers."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_store(tmp_path_factory.mktemp("messy"), random_dirty_store(seed=1))


@pytest.fixture(scope="session")
def by_hand(tmp_path_factory) -> str:
    return write_store(tmp_path_factory.mktemp("by_hand"), small_store())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_store(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "messy", "by_hand", "empty"])
def any_store(request) -> str:
    return request.getfixturevalue(request.param)
