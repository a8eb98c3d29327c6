from __future__ import annotations

import os
from pathlib import Path

import pytest

from forcelake.session import local_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone far from UTC to expose time-zone-dependent results."""
    settings = {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = local_session("forcelake-tests", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    awkward_tables.write(data_dir, empty=True)
    return str(data_dir)
