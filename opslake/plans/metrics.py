"""The five certified metrics and their supporting KPIs.

Metrics that span several tables are aggregated over a union of flagged rows, which scans each
table once and avoids joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.clock import days_before
from opslake.functions import codes
from opslake.functions.times import timestamp_literal, whole_hours
from opslake.model import Model
from opslake.operators.joins import lookup_join, union_all
from opslake.plans.overlay import get_live_incidents, get_mirrored_incidents


def count_open_by_market(incidents: DataFrame) -> DataFrame:
    """Count open incidents per market and severity, with the earliest opening time."""
    return (
        incidents.filter(codes.is_open())
        .groupBy("market", "severity")
        .agg(
            F.count("*").alias("open_incidents"),
            F.min("opened_at").alias("oldest_opened_at"),
        )
    )


def open_incidents_by_market(model: Model) -> DataFrame:
    """Return :func:`count_open_by_market` using mirror status, sorted by descending count."""
    return count_open_by_market(get_mirrored_incidents(model)).orderBy(
        F.desc("open_incidents"), "market", "severity"
    )


def incident_mttr(model: Model, days: int = 30) -> DataFrame:
    """Average the whole hours to resolve per market and service; unresolved incidents use their age."""
    hours = whole_hours(
        F.col("opened_at"), F.coalesce("resolved_at", timestamp_literal(model.as_of))
    )
    return (
        model.incidents_opened_from(days_before(model.as_of, days))
        .groupBy("market", "service_type")
        .agg(
            F.avg(hours).alias("avg_hours_to_resolve"),
            F.count("*").alias("incident_count"),
        )
    )


def order_fulfillment_sla(model: Model) -> DataFrame:
    """Count all orders, and those promised for today or later, per market, service and status."""
    on_track = F.col("promised_date") >= F.lit(model.as_of.date())
    return model.orders.groupBy("market", "service_type", "status").agg(
        F.count("*").alias("order_count"), F.count_if(on_track).alias("on_track_count")
    )


def technician_slots(model: Model) -> DataFrame:
    """Return technicians with ``slots``: their number of active bridge rows, with a minimum of one."""
    assignment_counts = (
        model.bridge.filter(codes.is_active_assignment())
        .groupBy("technician_id")
        .count()
    )
    with_counts = model.technicians.join(assignment_counts, "technician_id", "left")
    return with_counts.withColumn("slots", F.coalesce("count", F.lit(1))).drop("count")


def technician_utilization(model: Model) -> DataFrame:
    """Count technicians and their distinct assigned incidents per market, status and skill level.

    ``technician_count`` sums :func:`technician_slots`; ``distinct_technicians`` counts each one once.
    """
    group_cols = ["market", "status", "skill_level"]
    active = model.bridge.filter(codes.is_active_assignment()).select(
        "technician_id", "incident_id"
    )
    technician_lookup = model.technicians.select("technician_id", *group_cols)
    assignments = lookup_join(
        active, technician_lookup, ["technician_id"], "inner"
    ).select(*group_cols, "incident_id")
    return (
        union_all([technician_slots(model).select(*group_cols, "slots"), assignments])
        .groupBy(*group_cols)
        .agg(
            F.sum("slots").alias("technician_count"),
            F.count("slots").alias("distinct_technicians"),
            F.count_distinct("incident_id").alias("active_assignments"),
        )
    )


def executive_summary(model: Model, board: DataFrame | None = None) -> DataFrame:
    """Return one row of four headline KPIs using mirror status, plus the ``board`` row count if given."""
    flag_dfs = [
        get_mirrored_incidents(model).select(*_incident_flags()),
        *_supply_flags(model),
    ]
    if board is not None:
        flag_dfs.append(board.select(F.lit(True).alias("board_rows")))
    flags = union_all(flag_dfs)
    return flags.agg(*_count_flags(flags.columns))


def live_kpis(model: Model) -> DataFrame:
    """Return the headline KPIs using live status, plus the feed incident count and last update time."""
    from_feed = codes.is_from_feed().alias("stream_incidents")
    incidents = get_live_incidents(model).select(
        *_incident_flags(), from_feed, "updated_at"
    )
    flags = union_all([incidents, *_supply_flags(model)])
    kpi_cols = flags.drop("stream_incidents", "updated_at").columns
    return flags.agg(
        *_count_flags([*kpi_cols, "stream_incidents"]),
        F.max("updated_at").alias("last_update"),
    )


def compare_kpis(before: DataFrame, after: DataFrame) -> DataFrame:
    """Unpivot two single-row summaries into one row per ``metric`` with before and after values."""
    summaries = {"before_value": before, "after_value": after}
    unpivoted = union_all(
        df.unpivot([], None, "metric", name) for name, df in summaries.items()
    )
    return unpivoted.groupBy("metric").agg(
        *(F.max(name).alias(name) for name in summaries)
    )


def market_health(
    model: Model, requested_markets: DataFrame | None = None
) -> DataFrame:
    """Compute four KPIs per market in the data or in ``requested_markets``, ignoring status overlays.

    A P1 counts until it is closed, so ``open_p1`` includes resolved incidents.
    """
    unclosed_p1 = codes.is_p1() & (F.col("status") != "CLOSED")
    flag_dfs = [
        model.incidents.select(
            "market",
            codes.is_open().alias("open_incidents"),
            unclosed_p1.alias("open_p1"),
        ),
        model.orders.select(
            "market", codes.is_provisioning().alias("orders_provisioning")
        ),
        model.technicians.select(
            "market", codes.is_available().alias("available_technicians")
        ),
    ]
    if requested_markets is not None:
        flag_dfs.append(requested_markets.select(F.upper("market").alias("market")))
    flags = union_all(flag_dfs).dropna(subset="market")
    return flags.groupBy("market").agg(*_count_flags(flags.drop("market").columns))


def daily_incident_trend(model: Model, days: int = 14) -> DataFrame:
    """Count incidents opened per day, starting ``days`` days ago. Days with none are omitted."""
    return (
        model.incidents_opened_from(days_before(model.as_of, days))
        .groupBy(F.col("opened_at").cast("date").alias("day"))
        .agg(F.count("*").alias("incident_count"))
    )


def _incident_flags() -> list[Column]:
    return [
        codes.is_open().alias("total_open_incidents"),
        (codes.is_open() & codes.is_p1()).alias("open_p1_incidents"),
    ]


def _supply_flags(model: Model) -> list[DataFrame]:
    return [
        model.orders.select(codes.is_provisioning().alias("orders_in_provisioning")),
        model.technicians.select(codes.is_available().alias("available_technicians")),
    ]


def _count_flags(flags: list[str]) -> list[Column]:
    return [F.count_if(flag).alias(flag) for flag in flags]
