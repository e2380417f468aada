"""KPI reports and SQL queries over the model.

The first five reports also register their result as a session view named ``metric_<report>``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from opslake import semantic
from opslake.clock import AS_OF
from opslake.model import Model
from opslake.plans import audit, metrics
from opslake.schema import HOME_MARKET, OPEN_STATUSES, TRIAGE_CALLS
from opslake.sources.lake import Lake

_OPEN_COUNT_SQL = """
    SELECT upper(:market) AS market, upper(:severity) AS severity, count(*) AS open_count
    FROM service_incident AS incident
    WHERE incident.market = upper(:market)
      AND incident.severity = upper(:severity)
      AND array_contains(:statuses, incident.status)
"""


def open_incidents_by_market(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Count open incidents per market and severity, with the earliest opening time.

    Results are sorted by descending count unless ``order_by`` specifies sort columns.
    """
    lake = Lake.open(spark, source)
    metric_df = semantic.publish_metric(lake, "metric_open_incidents_by_market", as_of)
    return metric_df.orderBy(*order_by) if order_by else metric_df


def incident_mttr(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute mean time to resolve (MTTR) in hours per market and service over 30 days.

    Unresolved incidents contribute their current age.
    """
    lake = Lake.open(spark, source)
    return semantic.publish_metric(lake, "metric_incident_mttr", as_of)


def order_fulfillment_sla(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count all orders and those within their promised date, per market, service and status."""
    lake = Lake.open(spark, source)
    return semantic.publish_metric(lake, "metric_order_fulfillment_sla", as_of)


def technician_utilization(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count technicians and their active assignments per market, status and skill."""
    lake = Lake.open(spark, source)
    return semantic.publish_metric(lake, "metric_technician_utilization", as_of)


def executive_summary(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count open incidents, open P1s, provisioning orders and available technicians in one row."""
    lake = Lake.open(spark, source)
    return semantic.publish_metric(lake, "metric_executive_summary", as_of)


def live_kpis(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the executive summary with console edits applied, plus feed volume and freshness."""
    return metrics.live_kpis(Model.open(spark, source, as_of))


def market_health(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize incidents, orders and available technicians per market.

    Includes every market present in the model or requested in a health tool call.
    """
    lake = Lake.open(spark, source)
    health_calls = None
    if lake.has(TRIAGE_CALLS):
        health_calls = audit.get_tool_calls(
            lake.read(TRIAGE_CALLS)["tool_name", "market"], audit.HEALTH_TOOL
        )
    return metrics.market_health(Model.from_lake(lake, as_of), health_calls)


def daily_incident_trend(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF, days: int = 14
) -> DataFrame:
    """Count incidents opened per day over the last ``days`` days."""
    return metrics.daily_incident_trend(Model.open(spark, source, as_of), days)


def sql_query(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    text: str,
    parameters: Mapping[str, Any] | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Run an ad hoc SQL query with ``:name`` parameters over the tables, board and metrics."""
    lake = Lake.open(spark, source)
    return semantic.run_sql(
        lake, Model.from_lake(lake, as_of), text, parameters, max_rows
    )


def sql_open_count(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    market: str = HOME_MARKET,
    severity: str = "p1",
) -> DataFrame:
    """Count open incidents for a market and severity using SQL, as a tool call would."""
    return sql_query(
        spark,
        source,
        as_of=as_of,
        text=_OPEN_COUNT_SQL,
        parameters={
            "market": market,
            "severity": severity,
            "statuses": list(OPEN_STATUSES),
        },
        max_rows=semantic.MAX_TOOL_ROWS,
    )
