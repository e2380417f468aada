"""Shared fixtures for Spark sessions and input folders."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from opslake.runtime.session import build_session, configured
from tests import odd_tables, small_carrier
from tests.support import CLUSTER_LIKE_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Limit UI and debugging overhead, which would dominate thousands of tiny queries.
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.retainedJobs": "20",
            "spark.ui.retainedStages": "20",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture
def cluster(spark):
    """The session, configured to treat every table as too large to broadcast."""
    with configured(spark, CLUSTER_LIKE_SETTINGS):
        yield spark


@pytest.fixture(scope="session")
def side_by_side(request, spark):
    """Run all selected cases of a test parametrized by ``name`` concurrently, each in a new session.

    A tiny query uses at most one core. The test itself then only retrieves its case's result.
    """

    def run_cases(
        test: Callable, check: Callable, settings: dict | None = None
    ) -> dict[str, Future]:
        def run_in_new_session(name: str) -> None:
            session = spark.newSession()
            with configured(session, settings or {}):
                check(session, name)

        cases = [item for item in request.session.items if item.function is test]
        with ThreadPoolExecutor(max_workers=4) as pool:
            names = (case.callspec.params["name"] for case in cases)
            return {name: pool.submit(run_in_new_session, name) for name in names}

    return run_cases


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def carrier(tmp_path_factory) -> str:
    """A source folder with the manually verified tables from :mod:`tests.small_carrier`."""
    return write_tables(tmp_path_factory.mktemp("carrier"), small_carrier.tables())


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """A source folder with the edge-case tables from :mod:`tests.odd_tables`."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.tables())


@pytest.fixture
def deliver(tmp_path):
    """A function that appends rows to this test's source tables and returns their folder."""
    return lambda tables: write_tables(tmp_path / "source", tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
