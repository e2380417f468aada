"""Incident history, reconstructed from the landing log."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslake.functions.codes import is_open, is_p1
from opslake.functions.times import timestamp_literal
from opslake.model import Model
from opslake.operators.keyed import latest_by_key
from opslake.operators.ordering import running_max
from opslake.operators.runs import collapse_runs
from opslake.plans.conform import clean, get_dated_versions
from opslake.schema import INCIDENTS, VERSION_ORDER


def build_status_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per incident status interval, numbered from 1."""
    versions = get_dated_versions(log, INCIDENTS)
    return collapse_runs(versions, ["incident_id"], VERSION_ORDER, "status").selectExpr(
        "incident_id",
        "run AS spell",
        "status",
        "starts AS valid_from",
        "ends AS valid_to",
        "length AS versions",
    )


def daily_open_backlog(log: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count the incidents open in each market at the end of each day.

    Each open interval emits a delta of +1 on its start day and -1 on its end day. A running sum
    of the deltas gives the backlog without generating a row per incident and day.
    """
    end_exclusive = last_day + timedelta(days=1)
    versions = get_dated_versions(log, INCIDENTS).filter(
        F.col("updated_at") < timestamp_literal(end_exclusive)
    )
    day = F.greatest(F.col("updated_at").cast("date"), F.lit(first_day))
    daily_states = latest_by_key(
        versions.withColumn("day", day), ["incident_id", "day"], VERSION_ORDER
    )

    # Both windows have at most one row per day in each partition, even for hot keys.
    incident_window = Window.partitionBy("incident_id").orderBy("day")
    market_window = Window.partitionBy("market").orderBy("day")

    intervals = daily_states.withColumn(
        "until", F.coalesce(F.lead("day").over(incident_window), F.lit(end_exclusive))
    )
    boundary_deltas = F.stack(F.lit(2), "day", F.lit(1), "until", F.lit(-1))
    daily_deltas = (
        intervals.filter(is_open())
        .select("market", "severity", boundary_deltas.alias("day", "step"))
        .groupBy("market", "day")
        .agg(
            F.sum("step").alias("step"),
            F.sum(F.when(is_p1(), F.col("step")).otherwise(0)).alias("p1_step"),
        )
    )
    running_totals = daily_deltas.withColumns(
        {
            "open_incidents": F.sum("step").over(market_window),
            "open_p1": F.sum("p1_step").over(market_window),
            "until": F.coalesce(
                F.lead("day").over(market_window), F.lit(end_exclusive)
            ),
        }
    )
    each_day = F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day")
    return running_totals.filter(F.col("open_incidents") > 0).select(
        each_day, "market", "open_incidents", "open_p1"
    )


def repeat_incident_rate(model: Model, days: int = 7) -> DataFrame:
    """Compute the share of incidents that are repeats, per market and service.

    A repeat opens within ``days`` days after an earlier incident with the same account and service
    was resolved. Each resolution starts a repeat window, and a running max of the window ends in
    time order shows whether an incident opened inside one. This avoids a self-join per account.
    """
    partition_cols = ["customer_account_id", "service_type"]
    opened_at = F.col("opened_at")
    resolved_at = F.col("resolved_at")
    starts_window = (
        F.concat(*partition_cols).isNotNull()
        & opened_at.isNotNull()
        & resolved_at.isNotNull()
    )
    window_start = F.greatest(resolved_at, opened_at + F.lit(timedelta(microseconds=1)))
    opening_flags = F.when(starts_window, F.lit([True, False])).otherwise(F.lit([True]))
    events = model.incidents.select(
        "*", F.explode(opening_flags).alias("is_opening")
    ).select(
        *partition_cols,
        "market",
        "incident_id",
        "is_opening",
        F.when(F.col("is_opening"), opened_at).otherwise(window_start).alias("at"),
        F.when(~F.col("is_opening"), resolved_at + F.lit(timedelta(days=days))).alias(
            "watch_to"
        ),
    )
    order_cols = ["at", "is_opening", "incident_id"]
    stored = clean(model.stored(INCIDENTS.table), INCIDENTS)
    with_window_end = running_max(
        events, partition_cols, order_cols, "watch_to", drawn_from=stored
    )
    return (
        with_window_end.filter("is_opening")
        .groupBy("market", "service_type")
        .agg(
            F.count("*").alias("incident_count"),
            F.count_if(F.col("at") <= F.col("watch_to")).alias("repeat_count"),
        )
        .withColumn("repeat_rate", F.col("repeat_count") / F.col("incident_count"))
    )
