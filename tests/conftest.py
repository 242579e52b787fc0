"""Fixtures for the shared Spark session, sample tables, and limits that force large-data plans."""

from __future__ import annotations

import os

import duckdb
import pytest

from basketry import build_session, settings
from basketry.sources.tables import SCHEMAS, table_path


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.001", help="the folder in TEST_DATA_DIR to query"
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset exposes date logic that depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request):
    """Return the path to the sample tables directory."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def duck(tables):
    """Return a DuckDB connection with a view for each sample table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(tables, name)).create_view(name)
    return connection


@pytest.fixture
def set_limit(spark):
    """Yield a function that overrides a library limit for the duration of a test."""
    overridden_keys = []

    def override_limit(limit, value):
        overridden_keys.append(limit.key)
        spark.conf.set(limit.key, str(value))

    yield override_limit
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(params=["narrow", "wide"])
def any_width(request, set_limit):
    """Run a test twice: with the default limit, then treating baskets over five items as wide."""
    if request.param == "wide":
        set_limit(settings.PACKED_ITEMS, 5)


@pytest.fixture
def no_broadcasts(set_limit):
    """Disable broadcasts and lower the hot-key threshold to a few rows."""
    set_limit(settings.BROADCAST_BYTES, 0)
    set_limit(settings.ROWS_PER_KEY, 4)
