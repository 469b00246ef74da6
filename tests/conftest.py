"""Shared fixtures for the Spark session and source directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from playmart.session import start_session
from playmart.sources.warehouse import Warehouse
from tests.leagues import make_dirty_league, make_clean_league
from tests.support import write_sources

# The tests run many short queries, for which the optimizing JIT compiler is not worth its overhead.
JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a half-hour UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Source directory with several seasons of realistic data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    """Source directory for a small league with nulls, duplicates, ties and conflicting records."""
    return write_sources(tmp_path_factory.mktemp("rough"), **make_dirty_league())


@pytest.fixture(scope="session")
def tidy_dir(tmp_path_factory) -> str:
    """Source directory for a small league that passes every data quality check."""
    return write_sources(tmp_path_factory.mktemp("tidy"), **make_clean_league())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Source directory with empty tables."""
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "rough_dir"])
def source_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
