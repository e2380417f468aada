"""Operator and analyst dashboards, in full or as individual panels sorted for display."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.clock import AS_OF
from opslake.functions.codes import severity_rank
from opslake.model import Model
from opslake.plans import dashboards, metrics
from opslake.plans.overlay import get_live_incidents, get_mirrored_incidents


def ops_dashboard(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the operator's market, severity, order and technician panels with console edits."""
    return dashboards.ops_dashboard(Model.open(spark, source, as_of))


def market_open_counts(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count open incidents and open P1s per market, with console edits applied."""
    by_market = metrics.count_open_by_market(
        get_live_incidents(Model.open(spark, source, as_of))
    )
    return dashboards.market_open_counts(by_market).orderBy(
        F.desc("open_count"), "market"
    )


def severity_mix(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count open incidents per severity, with console edits applied."""
    by_market = metrics.count_open_by_market(
        get_live_incidents(Model.open(spark, source, as_of))
    )
    return dashboards.severity_totals(by_market).orderBy(severity_rank(), "severity")


def provisioning_by_market(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count orders in provisioning per market."""
    counts = dashboards.count_provisioning_orders(
        Model.open(spark, source, as_of).orders, "market"
    )
    return counts.orderBy(F.desc("order_count"), "market")


def technician_availability(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count available and busy technicians per market."""
    counts = dashboards.technician_availability(
        Model.open(spark, source, as_of).technicians
    )
    return counts.orderBy(F.desc("available_count"), "market")


def analytics_dashboard(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the analyst's order, service, status and technician panels."""
    return dashboards.analytics_dashboard(Model.open(spark, source, as_of))


def order_status_totals(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count orders per status."""
    totals = dashboards.order_status_totals(Model.open(spark, source, as_of).orders)
    return totals.orderBy(F.desc("order_count"), "status")


def service_mix(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count open incidents per service, based on mirror status."""
    by_service = dashboards.count_by_service_and_status(
        Model.open(spark, source, as_of)
    )
    return dashboards.service_mix(by_service).orderBy(
        F.desc("incident_count"), "service_type"
    )


def status_mix(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count open and resolved incidents per mirror status."""
    by_service = dashboards.count_by_service_and_status(
        Model.open(spark, source, as_of)
    )
    return dashboards.status_mix(by_service).orderBy(F.desc("incident_count"), "status")


def technician_status_totals(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count available and other technicians per market, each once per active assignment."""
    return dashboards.technician_status_totals(
        Model.open(spark, source, as_of)
    ).orderBy("market")


def severity_totals(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count open incidents per severity, based on mirror status."""
    by_market = metrics.count_open_by_market(
        get_mirrored_incidents(Model.open(spark, source, as_of))
    )
    return dashboards.severity_totals(by_market).orderBy(severity_rank(), "severity")


def market_severity_matrix(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return open incident counts as a market-by-severity matrix for a heat map."""
    by_market = metrics.count_open_by_market(
        get_mirrored_incidents(Model.open(spark, source, as_of))
    )
    return dashboards.market_severity_matrix(by_market)


def slowest_mttr(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF, limit: int = 12
) -> DataFrame:
    """Return the market and service groups with the highest mean time to resolve (MTTR)."""
    return dashboards.slowest_mttr(
        metrics.incident_mttr(Model.open(spark, source, as_of)), limit
    )


def provisioning_by_service(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count orders in provisioning per market and service."""
    orders = Model.open(spark, source, as_of).orders
    return dashboards.count_provisioning_orders(orders, "market", "service_type")
