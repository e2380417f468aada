"""Verify that each entry point with a cross-check SQL query returns exactly the same rows as that query."""

import re
from functools import partial

import pytest

from opslake import crosscheck
from opslake.cli import COMMANDS
from tests.support import CLUSTER_LIKE_SETTINGS, assert_matches_sql, physical_plan


def check(source: str, spark, name: str) -> None:
    result_df = COMMANDS[name](spark, source)
    assert_matches_sql(result_df, name, source)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas", physical_plan(result_df)
    )


@pytest.fixture(scope="module")
def on_sample(side_by_side, data_dir):
    return side_by_side(test_sample_tables, partial(check, str(data_dir / "sf0.001")))


@pytest.fixture(scope="module")
def on_odd(side_by_side, odd):
    return side_by_side(
        test_odd_tables_as_on_a_cluster, partial(check, odd), CLUSTER_LIKE_SETTINGS
    )


@pytest.mark.parametrize("name", crosscheck.names())
def test_sample_tables(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", crosscheck.names())
def test_odd_tables_as_on_a_cluster(on_odd, name):
    on_odd[name].result()
