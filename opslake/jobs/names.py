"""Jobs that register catalog tables and views, then compare them before and after a write."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake import publishing, semantic
from opslake.clock import AS_OF, PREVIOUS_REFRESH
from opslake.jobs.agent import approve_dispatch
from opslake.jobs.appends import append_and_refresh, append_batch, initialize_logs
from opslake.operators.joins import union_all
from opslake.plans.audit import ASSIGN_TOOL
from opslake.runtime.threads import map_concurrently
from opslake.schema import AUDIT, BRIDGE, ENTITIES, WRITEBACK
from opslake.sources import catalog
from opslake.sources.lake import Lake
from opslake.sources.store import Store

# Maps each metric view to its count column.
_COUNT_COLUMNS = {
    "open_incidents_by_market": "open_incidents",
    "incident_mttr": "incident_count",
    "order_fulfillment_sla": "order_count",
    "technician_utilization": "technician_count",
    "executive_summary": "total_open_incidents",
}


def current_metric_views(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    since: datetime = PREVIOUS_REFRESH,
    as_of: datetime = AS_OF,
    store: Store | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Create the five metric views, ingest rows from ``since`` onward, and report the changes.

    For a new target, the earlier rows are published first. The views are created once and queried
    by name before the batch, then again afterwards from a new session. Returns each view's row
    count and the sum of its count column, before and after.
    """
    lake = Lake.for_job(spark, source, target)
    namespace = namespace or catalog.default_namespace(lake)
    options = dict(as_of=as_of, store=store, namespace=namespace)
    if not all(lake.owns(entity.published) for entity in ENTITIES):
        initialize_logs(lake, since)
        append_batch(spark, {}, lake.root, **options)
    semantic.publish_metrics(lake, as_of, namespace)

    views = {
        view: catalog.qualified_name(lake, f"metric_{view}", namespace)
        for view in _COUNT_COLUMNS
    }
    totals = {
        view: F.coalesce(F.sum(column), F.lit(0))
        for view, column in _COUNT_COLUMNS.items()
    }
    before = lake.save("metric_views_before", _sizes(spark, views, totals))
    append_and_refresh(spark, source, lake.root, since=since, **options)
    after = lake.save("metric_views_after", _sizes(spark.newSession(), views, totals))
    return _compare_before_after(before, after, "view_name", "total")


def current_named_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = AS_OF,
    namespace: str | None = None,
) -> DataFrame:
    """Register the dispatch output tables, apply approved dispatches, and report the changes.

    The tables are registered once and queried by name before the requests, then again afterwards
    from a new session. Returns each table's total and dispatch row counts, before and after.
    """
    lake = Lake.for_job(spark, source, target)
    namespace = namespace or catalog.default_namespace(lake)
    dispatch_filters = {
        BRIDGE: F.col("assignment_status") == "CONFIRMED",
        WRITEBACK: F.col("status") == "DISPATCHED",
        AUDIT: F.col("tool_name") == ASSIGN_TOOL,
    }
    publishing.link_source_tables(lake, dispatch_filters)
    catalog.create_namespace(lake, namespace)
    tables = {
        spec.name: catalog.register_table(lake, spec, namespace)
        for spec in dispatch_filters
    }

    dispatch_counts = {
        spec.name: F.count_if(condition) for spec, condition in dispatch_filters.items()
    }
    before = lake.save("named_tables_before", _sizes(spark, tables, dispatch_counts))
    approve_dispatch(spark, source, lake.root, as_of=as_of)
    after = lake.save(
        "named_tables_after", _sizes(spark.newSession(), tables, dispatch_counts)
    )
    return _compare_before_after(before, after, "table_name", "dispatch")


def _sizes(
    spark: SparkSession,
    table_names: Mapping[str, str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Return the row count and one aggregate per labeled table, as read by the given session."""

    def summarize_table(label: str) -> DataFrame:
        return spark.table(table_names[label]).agg(
            F.lit(label), F.count("*"), aggregates[label]
        )

    return union_all(
        df.toDF("label", "size", "figure")
        for df in map_concurrently(spark, summarize_table, table_names)
    )


def _compare_before_after(
    before: DataFrame, after: DataFrame, join_key: str, metric: str
) -> DataFrame:
    before = before.toDF(join_key, "rows_before", f"{metric}_before")
    joined = before.join(
        after.toDF(join_key, "rows_after", f"{metric}_after"), join_key
    )
    return joined.select(
        join_key, "rows_before", "rows_after", f"{metric}_before", f"{metric}_after"
    )
