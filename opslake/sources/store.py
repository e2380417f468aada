"""The operational store, which holds keyed replicas for the dispatch console.

It is backed by a relational database (:class:`JdbcStore`), or by a lake if none is available.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.operators.joins import union_all
from opslake.operators.keyed import align_to_schema
from opslake.schema import TableSpec
from opslake.sources.lake import Lake

KEY_TYPE = "VARCHAR(255)"
FALLBACK_STORE_FOLDER = "replicas"


class Store(Protocol):
    """A store of keyed tables. Every write is atomic and creates its table if it is missing."""

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table exists."""

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table."""

    def replace(self, spec: TableSpec, df: DataFrame) -> object:
        """Overwrite the table with ``df``."""

    def insert(self, spec: TableSpec, df: DataFrame) -> None:
        """Insert ``df``, whose keys are expected to be new."""

    def upsert(
        self, spec: TableSpec, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``removed`` that are not also in ``df``."""


def get_store_or_fallback(store: Store | None, lake: Lake) -> Store:
    """Return ``store`` if given, otherwise a store backed by a folder of ``lake``."""
    return store or Lake(lake.spark, lake.path(FALLBACK_STORE_FOLDER))


class JdbcStore:
    """A store backed by a JDBC database that supports standard SQL, such as PostgreSQL.

    Executors load rows into a staging table over at most ``connections`` connections. A single
    transaction then applies them, so the console never sees a partial sync. Tables must have a
    single string key column. ``properties`` are connection properties, such as user and password.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table exists."""
        with self._connection() as connection:
            schema = connection.getSchema()
            return (
                connection.getMetaData().getTables(None, schema, spec.name, None).next()
            )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table, partitioned by key range. Each action queries the database again."""
        options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        if self.url.startswith("jdbc:derby:"):
            # Derby stores strings as CLOBs, which it cannot compare.
            options["pushDownPredicate"] = "false"
        df = self.spark.read.jdbc(
            self.url,
            _quote_identifier(spec.name),
            predicates=self._key_ranges(spec),
            properties=options,
        )
        return align_to_schema(df, spec.types)

    def replace(self, spec: TableSpec, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        with self._staged(spec, df) as staging_table:
            delete_sql = f"DELETE FROM {_quote_identifier(spec.name)}"
            self._apply(
                spec, staging_table, delete_sql, _build_insert_sql(staging_table, spec)
            )

    def insert(self, spec: TableSpec, df: DataFrame) -> None:
        """Insert the new rows in ``df``, skipping keys that the console has since inserted."""
        table = _quote_identifier(spec.name)
        key = _quote_identifier(*spec.key)
        with self._staged(spec, df) as staging_table:
            exists_sql = (
                f"SELECT 1 FROM {table} WHERE {table}.{key} = {staging_table}.{key}"
            )
            self._apply(
                spec,
                staging_table,
                f"{_build_insert_sql(staging_table, spec)} WHERE NOT EXISTS ({exists_sql})",
            )

    def upsert(
        self, spec: TableSpec, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``removed`` that are not also in ``df``."""
        table = _quote_identifier(spec.name)
        key = _quote_identifier(*spec.key)
        with self._staged(spec, df, removed) as staging_table:
            delete_sql = f"DELETE FROM {table} WHERE {key} IN (SELECT {key} FROM {staging_table})"
            self._apply(
                spec, staging_table, delete_sql, _build_insert_sql(staging_table, spec)
            )

    @contextmanager
    def _staged(
        self, spec: TableSpec, df: DataFrame, removed: DataFrame | None = None
    ) -> Iterator[str]:
        """Load a temporary staging table, using Spark's JDBC type mapping, and yield its name."""
        (key,) = spec.key
        dfs = [align_to_schema(df, spec.types).withColumn("live", F.lit(1))]
        if removed is not None:
            dfs.append(removed.select(key, F.lit(0).alias("live")))
        # Unlike uuid(), this gives a row a different ID on each task attempt.
        arrival_id = F.expr("reflect('java.util.UUID', 'randomUUID')")
        staged_df = (
            union_all(dfs)
            .repartition(self.connections, key)
            .withColumn("arrival", arrival_id)
        )

        staging_table = _quote_identifier(f"staging_{uuid.uuid4().hex}")
        column_types = f"{key} {KEY_TYPE}, arrival {KEY_TYPE}"
        options = {"createTableColumnTypes": column_types, **self.properties}
        staged_df.limit(0).write.jdbc(self.url, staging_table, properties=options)
        try:
            staged_df.write.jdbc(self.url, staging_table, "append", self.properties)
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _apply(self, spec: TableSpec, staging_table: str, *statements: str) -> None:
        """Run the statements in one transaction, which first creates the table if it is missing."""
        table = _quote_identifier(spec.name)
        key = _quote_identifier(*spec.key)
        create_statements = (
            f"CREATE TABLE {table} AS SELECT {_column_list(spec)} FROM {staging_table} WITH NO DATA",
            f"ALTER TABLE {table} ALTER COLUMN {key} SET NOT NULL",
            f"ALTER TABLE {table} ADD PRIMARY KEY ({key})",
        )
        self._execute(
            *(statements if self.has(spec) else create_statements + statements)
        )

    def _key_ranges(self, spec: TableSpec) -> list[str] | None:
        """Scan the primary key index to build predicates that partition the table evenly."""
        table = _quote_identifier(spec.name)
        key = _quote_identifier(*spec.key)
        with self._connection() as connection:
            row_count = int(_fetch_scalar(connection, f"SELECT COUNT(*) FROM {table}"))
            offsets = {
                row_count * i // self.connections for i in range(self.connections)
            } - {0}
            boundary_sql = f"SELECT {key} FROM {table} ORDER BY {key} OFFSET {{}} ROWS FETCH NEXT 1 ROW ONLY"
            boundary_keys = [
                _fetch_scalar(connection, boundary_sql.format(offset))
                for offset in sorted(offsets)
            ]
        bounds = [_quote_literal(value) for value in boundary_keys if value is not None]
        if not bounds:
            return None
        inner_ranges = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        return [f"{key} < {bounds[0]}", *inner_ranges, f"{key} >= {bounds[-1]}"]

    def _execute(self, *statements: str) -> None:
        """Run the statements as one transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


def _build_insert_sql(staging_table: str, spec: TableSpec) -> str:
    """Build an INSERT that deduplicates by key, since a retried task stages its rows again."""
    columns = _column_list(spec)
    return f"""
        INSERT INTO {_quote_identifier(spec.name)} ({columns})
        SELECT {columns}
        FROM {staging_table} JOIN (
            SELECT MIN("arrival") AS "chosen" FROM {staging_table}
            WHERE "live" = 1 GROUP BY {_quote_identifier(*spec.key)}
        ) AS "choices" ON "arrival" = "chosen"
    """


def _fetch_scalar(connection: Any, query: str) -> str | None:
    result_set = connection.createStatement().executeQuery(query)
    return result_set.getString(1) if result_set.next() else None


def _column_list(spec: TableSpec) -> str:
    return ", ".join(map(_quote_identifier, spec.columns))


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
