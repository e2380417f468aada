"""Reports for common analyst questions. Code arguments are case-insensitive."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from opslake.clock import AS_OF
from opslake.model import Model
from opslake.plans import metrics, questions
from opslake.plans.overlay import get_mirrored_incidents
from opslake.reports.current import dispatch_board
from opslake.schema import HOME_MARKET


def month_resolution_time(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    service_type: str | None = None,
) -> DataFrame:
    """Compute mean resolution time in hours per service for incidents resolved this month."""
    return questions.month_resolution_time(
        Model.open(spark, source, as_of), service_type
    )


def open_incidents_for_tier(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    tier: str = "enterprise",
    market: str | None = HOME_MARKET,
) -> DataFrame:
    """Return open incidents for the given customer tier and market."""
    return questions.open_incidents_for_tier(
        Model.open(spark, source, as_of), tier, market
    )


def accounts_with_open_incidents(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    tier: str = "enterprise",
    severity: str | None = "P1",
) -> DataFrame:
    """Return accounts in the given tier that have an open incident of the given severity."""
    return questions.accounts_with_open_incidents(
        Model.open(spark, source, as_of), tier, severity
    )


def account_exposure(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize business exposure per account: open incidents and unfulfilled orders."""
    return questions.account_exposure(Model.open(spark, source, as_of))


def order_backlog_ranking(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    status: str = "pending",
    service_type: str | None = "fiber",
) -> DataFrame:
    """Rank markets by order count for the given status and service type."""
    orders = Model.open(spark, source, as_of).orders
    return questions.order_backlog_ranking(orders, status, service_type)


def technicians_matching(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    status: str = "available",
    skill: str | None = "L2",
    market: str | None = None,
) -> DataFrame:
    """Return technicians with the given status and exact skill level, plus the match count."""
    return questions.technicians_matching(
        Model.open(spark, source, as_of), status, skill, market
    )


def dispatched_with_technicians(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    severity: str | None = "P2",
) -> DataFrame:
    """Return dispatched incidents of the given severity with their assigned technicians."""
    board = dispatch_board(spark, source, as_of=as_of)
    return questions.dispatched_with_technicians(board, severity)


def top_market_by_severity(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the market with the most open incidents per severity, with that severity's total."""
    by_market = metrics.count_open_by_market(
        get_mirrored_incidents(Model.open(spark, source, as_of))
    )
    return questions.top_market_by_severity(by_market)


def incidents_opened_since(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    lookback: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return incidents opened within the ``lookback`` window ending at ``as_of``."""
    return questions.incidents_opened_since(Model.open(spark, source, as_of), lookback)
