"""Helpers to write input tables, compare results and simulate mid-job failures."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from opslake import Lake, crosscheck
from opslake.schema import TableSpec

# Force small tables to use the same query plans as large ones. The time zone observes DST.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "America/New_York",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    """Build an Arrow table using ``spec``'s schema. Landing logs from a feed omit ``file_id``."""
    types = {name: _ARROW_TYPES[dtype] for name, dtype in spec.types.items()}
    if "seq" in types:
        del types["file_id"]
    return pa.Table.from_pylist(rows, pa.schema(types))


def write_tables(base_dir: Path, tables: Mapping[TableSpec, list[dict]]) -> str:
    """Append one Parquet file to each table under ``base_dir``."""
    for spec, rows in tables.items():
        table_dir = base_dir / f"{spec.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        pq.write_table(
            to_arrow_table(spec, rows), table_dir / f"part-{part_number:03d}.parquet"
        )
    return str(base_dir)


def make_df(spark, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows and a DDL schema string."""
    spec = TableSpec("frame", dict(field.split() for field in ddl.split(",")))
    records = [dict(zip(spec.columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(to_arrow_table(spec, records))


def to_multiset(rows: DataFrame | list) -> Counter:
    """Count rows for order-independent comparison, rounding floats to nine decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def collect_by_position(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by the ``position`` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.position)]


def run_duckdb(source: str | Path, query: str) -> tuple[list[str], list[tuple]]:
    """Run ``query`` in DuckDB on the tables in ``source`` and return its columns and rows."""
    with duckdb.connect() as connection:
        for table in Path(source).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.read_parquet(str(files)).create_view(table.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df: DataFrame, name: str, source: str | Path) -> None:
    """Assert that ``result_df`` has the same columns and rows as cross-check query ``name``."""
    columns, rows = run_duckdb(source, crosscheck.load_sql_statement(name))
    assert rows, "the input gives the query nothing to find"
    assert result_df.columns == columns
    actual = to_multiset(result_df)
    expected = to_multiset(rows)
    assert (
        actual == expected
    ), f"extra: {list(actual - expected)[:3]}, lost: {list(expected - actual)[:3]}"


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the plan that actually ran."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopped_at(table: str) -> Iterator[None]:
    """Inject a failure just before ``table`` is written and assert that the block raises it."""
    original_write = Lake._write

    def fail_on_target_write(lake, spec, *args):
        if spec.name == table:
            raise RuntimeError("stopped by the test")
        return original_write(lake, spec, *args)

    with mock.patch.object(Lake, "_write", fail_on_target_write):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
