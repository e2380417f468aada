"""Parameterized queries for common analyst questions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslake.clock import month_start
from opslake.functions.codes import matches_codes, is_open, is_p1
from opslake.functions.times import timestamp_literal, whole_hours
from opslake.model import Model
from opslake.operators.joins import lookup_join, union_all
from opslake.plans.conform import clean
from opslake.plans.overlay import get_live_incidents, get_mirrored_incidents
from opslake.schema import INCIDENTS, TECHNICIANS, UNFINISHED_ORDER_STATUSES


def month_resolution_time(model: Model, service_type: str | None = None) -> DataFrame:
    """Average the whole hours to resolution per service type for incidents resolved this month."""
    month = F.trunc(F.col("resolved_at").cast("date"), "month")
    hours = whole_hours(F.col("opened_at"), F.col("resolved_at"))
    return (
        model.incidents.dropna(subset="opened_at")
        .filter(
            (month == F.lit(month_start(model.as_of)))
            & matches_codes(service_type=service_type)
        )
        .groupBy("service_type")
        .agg(
            F.avg(hours).alias("avg_hours_to_resolve"),
            F.count("*").alias("incident_count"),
        )
    )


def open_incidents_for_tier(model: Model, tier: str, market: str | None) -> DataFrame:
    """Return a market's open incidents, by mirror status, for accounts in the given tier."""
    output_columns = [
        "incident_id",
        "title",
        "severity",
        "status",
        "opened_at",
        "account_id",
    ]
    incidents = _rename_account_key(
        get_mirrored_incidents(model).filter(is_open() & matches_codes(market=market))
    )
    accounts = model.accounts.filter(matches_codes(tier=tier)).select(
        "account_id", "account_name"
    )
    stored = _rename_account_key(model.stored(INCIDENTS.table))
    matched = lookup_join(
        incidents, accounts, ["account_id"], "inner", drawn_from=stored
    )
    return matched.select(*output_columns, "account_name")


def accounts_with_open_incidents(
    model: Model, tier: str, severity: str | None
) -> DataFrame:
    """Return the distinct accounts in a tier that have an open incident of the given severity."""
    incidents = _rename_account_key(
        get_mirrored_incidents(model).filter(
            is_open() & matches_codes(severity=severity)
        )
    )
    affected_ids = incidents.select("account_id").distinct()
    accounts = model.accounts.filter(matches_codes(tier=tier))
    return accounts.join(affected_ids, "account_id").select(
        "account_id", "account_name", "market"
    )


def account_exposure(model: Model) -> DataFrame:
    """Summarize open incidents (by live status) and unfinished and overdue orders per account."""
    incidents = _rename_account_key(get_live_incidents(model).filter(is_open())).select(
        "account_id", F.lit(True).alias("is_incident"), "severity", "opened_at"
    )
    unfinished_orders = model.orders.filter(
        F.col("status").isin(*UNFINISHED_ORDER_STATUSES)
    )
    orders = _rename_account_key(unfinished_orders).select(
        "account_id", F.lit(False).alias("is_incident"), "promised_date"
    )
    exposure = (
        union_all([incidents, orders])
        .groupBy("account_id")
        .agg(
            F.count_if("is_incident").alias("open_incidents"),
            F.count_if(is_p1()).alias("open_p1"),
            F.min("opened_at").alias("oldest_opened_at"),
            F.count_if(~F.col("is_incident")).alias("unfinished_orders"),
            F.count_if(F.col("promised_date") < F.lit(model.as_of.date())).alias(
                "overdue_orders"
            ),
        )
    )
    return model.accounts.select("account_id", "account_name", "tier").join(
        exposure, "account_id"
    )


def order_backlog_ranking(
    orders: DataFrame, status: str, service_type: str | None
) -> DataFrame:
    """Rank markets by their number of matching orders. Tied markets share a rank."""
    matching = orders.filter(matches_codes(status=status, service_type=service_type))
    market_counts = matching.groupBy("market").agg(F.count("*").alias("order_count"))
    rank = F.rank().over(Window.orderBy(F.desc("order_count")))
    return market_counts.withColumn("backlog_rank", rank)


def technicians_matching(
    model: Model, status: str, skill: str | None = None, market: str | None = None
) -> DataFrame:
    """Return technicians matching a status and exact skill, with per-market and overall counts."""
    matching = model.technicians.filter(
        matches_codes(status=status, skill_level=skill, market=market)
    )
    matching = matching.select("technician_id", "technician_name", "market")
    market_counts = matching.groupBy("market").agg(F.count("*").alias("market_total"))
    overall_total = market_counts.agg(F.sum("market_total")).scalar()
    stored = clean(model.stored(TECHNICIANS.table), TECHNICIANS)
    with_counts = lookup_join(
        matching, market_counts, ["market"], match_nulls=True, drawn_from=stored
    )
    return with_counts.select(
        *matching.columns, "market_total", overall_total.alias("overall_total")
    )


def dispatched_with_technicians(board: DataFrame, severity: str | None) -> DataFrame:
    """Return the board rows of dispatched incidents that have a known technician."""
    dispatched = board.filter(
        matches_codes(incident_status="DISPATCHED", severity=severity)
    )
    return dispatched.dropna(subset="technician_id").select(
        "incident_id",
        "title",
        "market",
        "account_name",
        "technician_id",
        "technician_name",
        "assignment_status",
        "assigned_at",
    )


def top_market_by_severity(market_counts: DataFrame) -> DataFrame:
    """Return each severity's total and its market with the most open incidents, including ties."""
    severity_window = Window.partitionBy("severity")
    with_totals = market_counts.select(
        "severity",
        "market",
        "open_incidents",
        F.sum("open_incidents").over(severity_window).alias("severity_total"),
        F.max("open_incidents").over(severity_window).alias("most"),
    )
    return with_totals.filter(F.col("open_incidents") == F.col("most")).drop("most")


def incidents_opened_since(model: Model, lookback: timedelta) -> DataFrame:
    """Return incidents opened in the lookback window ending at ``as_of``, both bounds inclusive."""
    recent = model.incidents_opened_from(model.as_of - lookback)
    return recent.filter(F.col("opened_at") <= timestamp_literal(model.as_of)).select(
        "incident_id", "title", "severity", "status", "market", "opened_at"
    )


def _rename_account_key(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("customer_account_id", "account_id")
