"""Fixtures for the shared Spark session and test data folders."""

from __future__ import annotations

import os
from uuid import uuid4

import pytest

from farebox.session import build_session
from farebox.sinks.catalog import create_schema
from farebox.sinks.database import Database
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry a failed task once to mimic task retries on a cluster.
        "spark.master": "local[8,2]",
        # Use a time zone with daylight saving to verify that wall-clock times are never converted through it.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of short jobs, for which the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("farebox-tests", cores=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def schema(spark, tmp_path) -> str:
    """Create a new, empty catalog schema."""
    return create_schema(spark, f"test_{uuid4().hex}", str(tmp_path / "schema"))


@pytest.fixture(scope="session")
def database(spark, tmp_path_factory) -> Database:
    """Create a database embedded in the Spark process, without opening a port."""
    return Database.embedded(spark, str(tmp_path_factory.mktemp("database") / "trips"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
