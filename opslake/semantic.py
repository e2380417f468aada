"""SQL semantic layer exposing eight model tables, the dispatch board and five metric views."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from operator import methodcaller
from typing import Any

from pyspark.sql import DataFrame

from opslake import metric_views
from opslake.functions.times import timestamp_literal
from opslake.model import Model
from opslake.plans import board, metrics
from opslake.runtime.threads import map_concurrently
from opslake.schema import BOARD, MODEL_TABLES, REFRESH_CLOCK
from opslake.sources import catalog
from opslake.sources.lake import Lake

MAX_TOOL_ROWS = 100

METRIC_VIEWS: dict[str, Callable[[Model], DataFrame]] = {
    "metric_open_incidents_by_market": metrics.open_incidents_by_market,
    "metric_incident_mttr": metrics.incident_mttr,
    "metric_order_fulfillment_sla": metrics.order_fulfillment_sla,
    "metric_technician_utilization": metrics.technician_utilization,
    "metric_executive_summary": metrics.executive_summary,
}


def get_current_board(lake: Lake, model: Model) -> DataFrame:
    """Return the last materialized dispatch board, or compute it from ``model`` if none exists."""
    return lake.read(BOARD) if lake.has(BOARD) else board.dispatch_board(model)


def publish_metric(lake: Lake, name: str, as_of: datetime) -> DataFrame:
    """Return a metric as of ``as_of`` and register a temporary view for it under ``name``.

    If a refresh has published the lake's metrics, the view reflects later writes. If the lake has
    only landing logs, the view is a snapshot of the current files.
    """
    metric_df = METRIC_VIEWS[name](Model.from_lake(lake, as_of))
    if lake.owns(REFRESH_CLOCK):
        _define_metrics(lake, [name], None)
    else:
        metric_df.createOrReplaceTempView(name)
    return metric_df


def publish_metrics(lake: Lake, as_of: datetime, namespace: str | None = None) -> None:
    """Create the five metric views on top of the table views, so they reflect every write."""
    _set_clock(lake, as_of)
    catalog.create_namespace(lake, namespace)
    _define_metrics(lake, METRIC_VIEWS, namespace)


def advance_clock(lake: Lake, as_of: datetime) -> None:
    """Update the as-of timestamp of the metric views, if they have been published."""
    if lake.owns(REFRESH_CLOCK):
        _set_clock(lake, as_of)


def _set_clock(lake: Lake, as_of: datetime) -> None:
    lake.replace(
        REFRESH_CLOCK,
        lake.spark.range(0, 1, 1, 1).select(timestamp_literal(as_of).alias("as_of")),
    )


def _define_metrics(
    lake: Lake, metric_names: Iterable[str], namespace: str | None
) -> None:
    queries = {name: metric_views.STATEMENTS[name] for name in metric_names}
    referenced_tables = re.findall(r"\{(\w+)\}", "".join(queries.values()))
    specs = [
        spec
        for spec in (*MODEL_TABLES, REFRESH_CLOCK)
        if spec.name in referenced_tables
    ]
    view_names = map_concurrently(
        lake.spark, lambda spec: catalog.register_table(lake, spec, namespace), specs
    )
    view_names = {spec.name: name for spec, name in zip(specs, view_names)}
    for name, query in queries.items():
        catalog.define_view(lake, name, query.format_map(view_names), namespace)


def run_sql(
    lake: Lake,
    model: Model,
    sql_text: str,
    parameters: Mapping[str, Any] | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Run a SQL query against the model. ``:name`` parameters are bound, never interpolated.

    The SQL is wrapped in a subquery, so DDL and DML statements fail to parse.
    """
    view_builders = {
        **{spec.name: methodcaller("table", spec) for spec in MODEL_TABLES},
        BOARD.name: lambda model: get_current_board(lake, model),
        **METRIC_VIEWS,
    }
    for name in view_builders.keys() & set(re.findall(r"\w+", sql_text.lower())):
        view_builders[name](model).createOrReplaceTempView(name)
    query = f"SELECT * FROM (\n{sql_text.strip().removesuffix(';')}\n)"
    result_df = lake.spark.sql(query, args=dict(parameters or {}))
    return result_df if max_rows is None else result_df.limit(max_rows)
