"""Test that empty input tables produce zero-valued summaries and otherwise empty results."""

from functools import partial

import pytest

from opslake.cli import COMMANDS
from tests import odd_tables
from tests.support import write_tables

REQUIRE_ARGUMENTS = ("append_batch", "sql_query")
FIXED_ROW_COUNTS = {
    "affected_accounts_estimate": 1,
    "append_and_refresh": 4,
    "compact_lake": 4,
    "current_metric_views": 5,
    "current_named_tables": 3,
    "cutover_validation": 4,
    "deploy_model_catalog": 8,
    "executive_summary": 1,
    "expectations_report": 9,
    "key_uniqueness_check": 8,
    "live_kpis": 1,
    "medallion_refresh": 9,
    "orphan_rate_check": 5,
    "refresh_lake": 1,
    "required_column_check": 21,
    "semantic_setup": 1,
    "sql_open_count": 1,
    "stream_kpi_refresh": 1,
    "table_health": 8,
}


def check(source: str, spark, name: str) -> None:
    result_df = COMMANDS[name](spark, source)
    rows = result_df.collect()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    for column, dtype in result_df.dtypes:
        if name == "current_metric_views" and column.startswith("rows_"):
            assert all(
                row[column] == (row.view_name == "executive_summary") for row in rows
            )
        elif dtype == "bigint":
            assert all(row[column] == 0 for row in rows)
        elif column == "passed":
            assert all(row.passed is True for row in rows)


@pytest.fixture(scope="module")
def outcomes(side_by_side, tmp_path_factory):
    tables = {spec: [] for spec in odd_tables.tables()}
    source = write_tables(tmp_path_factory.mktemp("empty"), tables)
    return side_by_side(test_empty_tables, partial(check, source))


@pytest.mark.parametrize(
    "name", [name for name in COMMANDS if name not in REQUIRE_ARGUMENTS]
)
def test_empty_tables(outcomes, name):
    outcomes[name].result()
