"""Reports on incident history and the distribution of incidents across customers."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from opslake.clock import AS_OF, days_before, year_start
from opslake.model import Model
from opslake.plans import distributions, history, timelines
from opslake.schema import AUDIT, BRIDGE, INCIDENTS, ORDERS, STATUS_EDITS, TECHNICIANS
from opslake.sources.lake import Lake


def incident_status_history(spark: SparkSession, source: str) -> DataFrame:
    """Reconstruct the time each incident spent in each status from the landing log."""
    return history.build_status_history(Lake.open(spark, source).read(INCIDENTS.log))


def incident_timeline(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each incident's feed versions, edits, assignments and audited calls, with authors."""
    tables = map(
        Lake.open(spark, source).read, (INCIDENTS.log, STATUS_EDITS, BRIDGE, AUDIT)
    )
    return timelines.incident_timeline(*tables, as_of)


def state_at_assignment(spark: SparkSession, source: str) -> DataFrame:
    """Return the incident's wait time and the technician's state as of each assignment."""
    lake = Lake.open(spark, source)
    return timelines.state_at_assignment(
        *map(lake.read, (BRIDGE, INCIDENTS.log, TECHNICIANS.log))
    )


def order_delivery_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compute activation lead time and on-time delivery rate per market and service.

    On-time delivery is measured against the originally promised date.
    """
    return timelines.order_delivery_performance(
        Lake.open(spark, source).read(ORDERS.log)
    )


def daily_open_backlog(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    first_day: date | None = None,
) -> DataFrame:
    """Count open incidents per market at the end of each day.

    Covers ``first_day`` (January 1 by default) through the day before ``as_of``.
    """
    log = Lake.open(spark, source).read(INCIDENTS.log)
    return history.daily_open_backlog(
        log, first_day or year_start(as_of), days_before(as_of, 1)
    )


def repeat_incident_rate(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Compute how often a customer's service fails again within ``days`` days of a repair."""
    return history.repeat_incident_rate(Model.open(spark, source, as_of), days)


def resolution_time_percentiles(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute median and tail resolution times per market and severity, which a mean would mask."""
    return distributions.resolution_time_percentiles(
        Model.open(spark, source, as_of).incidents
    )


def affected_accounts_estimate(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate distinct accounts with incidents per market and week, per market and overall."""
    return distributions.estimate_affected_accounts(
        Model.open(spark, source, as_of).incidents
    )


def noisy_accounts(
    spark: SparkSession, source: str, *, min_pct: float = 1.0
) -> DataFrame:
    """Return accounts that produce at least ``min_pct`` percent of the incident feed's rows."""
    return distributions.noisy_accounts(
        Lake.open(spark, source).read(INCIDENTS.log), min_pct
    )
