"""Register lake tables as SQL views and keep the views up to date.

Each view points at the table's current directories, so replacing it is atomic and readers never see
an empty or partially written table. The lake tracks registered views and refreshes them on every
write to the table, from any job. Views in a ``namespace`` are persisted in the catalog. Without a
namespace they are global temporary views, which last for the lifetime of the Spark application.
"""

from __future__ import annotations

import hashlib
import posixpath
from typing import TYPE_CHECKING
from urllib.parse import quote, unquote

from opslake.runtime import files
from opslake.schema import MODEL_TABLES, TableSpec

if TYPE_CHECKING:
    from opslake.sources.lake import Lake

_SPECS_BY_NAME = {spec.name: spec for spec in MODEL_TABLES}

# Registered global temporary views, as (application ID, view name) pairs.
_temp_views: set[tuple[str, str]] = set()


def default_namespace(lake: Lake) -> str:
    """Return a namespace name derived from a hash of the lake's root path."""
    root = files.qualify_path(lake.spark, lake.root)
    return f"opslake_{hashlib.sha256(root.encode()).hexdigest()[:12]}"


def create_namespace(lake: Lake, namespace: str | None) -> None:
    """Create the catalog namespace if one is given and it does not already exist."""
    if namespace:
        location = _quote_literal(lake.path("_catalog"))
        lake.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {location}"
        )


def qualified_name(lake: Lake, name: str, namespace: str | None = None) -> str:
    """Return the fully qualified name of a lake view, usable from any session."""
    if namespace:
        return _quote_identifier(namespace, name)
    global_temp_db = lake.spark.conf.get("spark.sql.globalTempDatabase")
    return _quote_identifier(global_temp_db, f"{default_namespace(lake)}_{name}")


def register_table(lake: Lake, spec: TableSpec, namespace: str | None = None) -> str:
    """Register the table as a view and return its qualified name. ``namespace`` must exist if given."""
    view_name = qualified_name(lake, spec.name, namespace)
    if not namespace:
        _temp_views.add((lake.spark.sparkContext.applicationId, view_name))
    elif not files.exists(
        lake.spark, marker := lake.path(spec.name, "names", quote(namespace, ""))
    ):
        files.write_bytes(lake.spark, marker, b"")
    _create_table_view(lake, spec, namespace)
    return view_name


def publish_view(lake: Lake, spec: TableSpec, namespace: str | None = None) -> None:
    """Register the table and also expose it in this session under its unqualified name."""
    create_namespace(lake, namespace)
    define_view(
        lake, spec.name, f"SELECT * FROM {register_table(lake, spec, namespace)}"
    )


def define_view(
    lake: Lake, name: str, query: str, namespace: str | None = None
) -> None:
    """Create a temporary view, plus a persistent view in ``namespace`` if given.

    The query is resolved again on every read.
    """
    lake.spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {_quote_identifier(name)} AS {query}"
    )
    if namespace:
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(namespace, name)} AS {query}"
        )


def refresh_table_views(lake: Lake, spec: TableSpec) -> None:
    """Point all of a table's registered views at its current directories after a write."""
    if (
        lake.spark.sparkContext.applicationId,
        qualified_name(lake, spec.name),
    ) in _temp_views:
        _create_table_view(lake, spec, None)
    for marker in files.glob(lake.spark, lake.path(spec.name, "names", "*")):
        namespace = unquote(posixpath.basename(marker))
        if lake.spark.catalog.databaseExists(_quote_identifier(namespace)):
            _create_table_view(lake, spec, namespace)


def _create_table_view(lake: Lake, spec: TableSpec, namespace: str | None) -> None:
    """Create or replace a view of the declared columns, excluding internal metadata columns."""
    public_types = {
        column: dtype
        for column, dtype in spec.types.items()
        if not column.startswith("_")
    }
    spec = _SPECS_BY_NAME.get(spec.name) or TableSpec(spec.name, public_types, spec.key)
    view_name = qualified_name(lake, spec.name, namespace)
    if namespace:
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS {_build_select_sql(lake, spec)}"
        )
    else:
        lake.read(spec).createOrReplaceGlobalTempView(view_name.rpartition(".")[2])


def _build_select_sql(lake: Lake, spec: TableSpec) -> str:
    """Build the SQL equivalent of :meth:`Lake.read`, since a catalog can only persist views as SQL."""
    layout = lake.layout(spec)
    if not layout and lake.seed is not None:
        return _build_select_sql(lake.seed, spec)
    columns = ", ".join(spec.columns)
    keys = ", ".join(spec.key)
    base_queries = [
        _scan(lake, spec, path) for path in layout.plain if _has_files(lake, path)
    ]
    if layout.linked:
        base_queries.append(
            f"SELECT * FROM ({_build_select_sql(lake.open(lake.spark, layout.linked), spec)})"
        )
    base_sql = (
        " UNION ALL ".join(base_queries)
        or f"SELECT {_declared_columns_sql(spec, {})} WHERE false"
    )
    if not layout.patches:
        return base_sql
    patch_columns = f"{columns}, _live, _version"
    patch_queries = (
        f"SELECT {patch_columns} FROM parquet.{_quote_identifier(path)}"
        for path in layout.patches
    )
    join_condition = " AND ".join(f"stored.{key} <=> newest.{key}" for key in spec.key)
    return f"""
        WITH plain AS ({base_sql}),
        patches AS ({" UNION ALL ".join(patch_queries)}),
        newest AS (SELECT {keys}, max(_version) AS _version FROM patches GROUP BY {keys})
        SELECT {columns} FROM plain AS stored LEFT ANTI JOIN newest ON {join_condition}
        UNION ALL
        SELECT {columns} FROM patches AS stored
        LEFT SEMI JOIN newest ON {join_condition} AND stored._version = newest._version
        WHERE _live
    """


def _has_files(lake: Lake, path: str) -> bool:
    """Return whether ``path`` has data files to scan.

    An empty partitioned write leaves only a ``_SUCCESS`` marker, so SQL cannot infer a schema.
    """
    return not path.endswith("-full") or len(files.glob(lake.spark, f"{path}/*")) > 1


def _scan(lake: Lake, spec: TableSpec, path: str) -> str:
    """Build a SELECT that reads ``path`` with the declared schema.

    Lake-managed files already match it. External files may lack columns or have zoned timestamps.
    """
    is_external = path.endswith(".parquet")
    stored_types = (
        dict(lake.spark.read.parquet(path).dtypes) if is_external else spec.types
    )
    quoted_path = _quote_identifier(files.qualify_path(lake.spark, path))
    return (
        f"SELECT {_declared_columns_sql(spec, stored_types)} FROM parquet.{quoted_path}"
    )


def _declared_columns_sql(spec: TableSpec, stored_types: dict[str, str]) -> str:
    def build_column_sql(column: str, dtype: str) -> str:
        if stored_types.get(column) == dtype:
            return column
        if stored_types.get(column) == "timestamp":
            epoch_offset = f"unix_micros({column}) * INTERVAL '0.000001' SECOND"
            return f"TIMESTAMP_NTZ '1970-01-01 00:00' + {epoch_offset} AS {column}"
        return f"CAST({column if column in stored_types else 'NULL'} AS {dtype}) AS {column}"

    return ", ".join(
        build_column_sql(column, dtype) for column, dtype in spec.types.items()
    )


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
