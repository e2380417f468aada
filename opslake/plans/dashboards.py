"""Queries for the operator and analyst dashboard panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions import codes
from opslake.functions.text import is_filled
from opslake.model import Model
from opslake.operators.checks import total
from opslake.operators.joins import union_all
from opslake.operators.ordering import top_rows
from opslake.plans.metrics import technician_slots
from opslake.plans.overlay import get_live_incidents, get_mirrored_incidents
from opslake.schema import SEVERITIES


def market_open_counts(by_market: DataFrame) -> DataFrame:
    """Roll up counts by market and severity to open incidents and open P1s per market."""
    p1_count = F.when(codes.is_p1(), F.col("open_incidents"))
    return by_market.groupBy("market").agg(
        total("open_incidents").alias("open_count"), total(p1_count).alias("p1_count")
    )


def severity_totals(by_market: DataFrame) -> DataFrame:
    """Roll up counts by market and severity to open incidents per severity."""
    return by_market.groupBy("severity").agg(
        total("open_incidents").alias("incident_count")
    )


def market_severity_matrix(by_market: DataFrame) -> DataFrame:
    """Pivot counts to one row per non-empty market and one zero-filled column per valid severity."""
    severity_counts = [
        total(F.when(F.col("severity") == code, F.col("open_incidents"))).alias(
            code.lower()
        )
        for code in SEVERITIES
    ]
    return by_market.filter(is_filled("market")).groupBy("market").agg(*severity_counts)


def count_provisioning_orders(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Count orders in provisioning, grouped by ``group_cols``."""
    return (
        orders.filter(codes.is_provisioning())
        .groupBy(*group_cols)
        .agg(F.count("*").alias("order_count"))
    )


def order_status_totals(orders: DataFrame) -> DataFrame:
    """Count orders per status."""
    return orders.groupBy("status").agg(F.count("*").alias("order_count"))


def technician_availability(technicians: DataFrame) -> DataFrame:
    """Count available and busy technicians per market. Off duty is busy; a null status is neither."""
    return technicians.groupBy("market").agg(
        F.count_if(codes.is_available()).alias("available_count"),
        F.count_if(~codes.is_available()).alias("busy_count"),
    )


def technician_status_totals(model: Model) -> DataFrame:
    """Sum available and other technician slots per non-empty market, as in the utilization metric."""
    available = codes.is_available().eqNullSafe(True)
    slots = F.col("slots")
    return (
        technician_slots(model)
        .filter(is_filled("market"))
        .groupBy("market")
        .agg(
            total(F.when(available, slots)).alias("available_count"),
            total(F.when(~available, slots)).alias("busy_count"),
        )
    )


def count_by_service_and_status(model: Model) -> DataFrame:
    """Count open and resolved incidents per service and mirror status."""
    incidents = get_mirrored_incidents(model).filter(
        codes.is_open() | (F.col("status") == "RESOLVED")
    )
    return incidents.groupBy("service_type", "status").agg(
        F.count("*").alias("incident_count")
    )


def service_mix(by_service: DataFrame) -> DataFrame:
    """Roll up :func:`count_by_service_and_status` to open incidents per service."""
    # Filtering after the sum lets this panel share one shuffle with the status panel.
    open_count = F.sum(F.when(codes.is_open(), F.col("incident_count"))).alias(
        "incident_count"
    )
    return (
        by_service.groupBy("service_type")
        .agg(open_count)
        .dropna(subset="incident_count")
    )


def status_mix(by_service: DataFrame) -> DataFrame:
    """Roll up :func:`count_by_service_and_status` to incidents per status."""
    return by_service.groupBy("status").agg(
        total("incident_count").alias("incident_count")
    )


def slowest_mttr(mttr: DataFrame, limit: int) -> DataFrame:
    """Return the market and service groups with the highest MTTR, rounded to one decimal place."""
    rounded = mttr.withColumn("avg_hours", F.round("avg_hours_to_resolve", 1))
    slowest = top_rows(rounded, [F.desc("avg_hours"), "market", "service_type"], limit)
    return slowest.select("position", "market", "avg_hours", "incident_count")


def ops_dashboard(model: Model) -> DataFrame:
    """Build the four operator panels using live status. Two share one incident aggregation."""
    open_incidents = get_live_incidents(model).filter(codes.is_open())
    by_market = open_incidents.groupBy("market", "severity").agg(
        F.count("*").alias("open_incidents")
    )
    return _union_panels(
        markets=market_open_counts(by_market),
        severity=severity_totals(by_market),
        orders=count_provisioning_orders(model.orders, "market"),
        technicians=technician_availability(model.technicians),
    )


def analytics_dashboard(model: Model) -> DataFrame:
    """Build the four analyst panels using mirror status. Two share one incident aggregation."""
    by_service = count_by_service_and_status(model)
    return _union_panels(
        order_status=order_status_totals(model.orders),
        service_mix=service_mix(by_service),
        status_mix=status_mix(by_service),
        technicians=technician_status_totals(model),
    )


def _union_panels(**panels: DataFrame) -> DataFrame:
    """Union panels, each with a label and one or two count columns, into one long-format table."""
    column_names = ["label", "item_count", "second_count"]
    return union_all(
        df.toDF(*column_names[: len(df.columns)]).select(
            F.lit(panel).alias("panel"), "*"
        )
        for panel, df in panels.items()
    )
