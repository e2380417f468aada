"""Fixtures for the sample corpus and a session tuned for small tables."""

from pathlib import Path

import pytest

from opslake.runtime.session import configured


@pytest.fixture(scope="session")
def sample(data_dir) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "4"}):
        yield
