"""Incident feed aggregations. Those that read the log directly support both batch and streaming."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslake.functions.codes import is_p1, passes_rule
from opslake.functions.times import truncate_to_hour
from opslake.operators.copies import distinct_rows
from opslake.plans.conform import clean
from opslake.schema import INCIDENTS

# Maximum gap within a burst. Must be at least one hour, since bursts are built from hourly buckets.
BURST_GAP = timedelta(hours=1)


def daily_rule_counts(log: DataFrame, allowance: timedelta) -> DataFrame:
    """Count versions, violations of each rule and late arrivals per landing day."""
    violations = {rule.column: ~passes_rule(rule) for rule in INCIDENTS.rules}
    is_late = F.col("landed_at") > F.col("updated_at") + F.lit(allowance)
    return (
        clean(log, INCIDENTS)
        .groupBy(F.col("landed_at").cast("date").alias("landing_day"))
        .agg(
            F.count("*").alias("versions"),
            F.count_if(violations["incident_id"]).alias("bad_id"),
            F.count_if(violations["severity"]).alias("bad_severity"),
            F.count_if(violations["status"]).alias("bad_status"),
            F.count_if(is_late).alias("late"),
        )
    )


def hourly_intake(log: DataFrame) -> DataFrame:
    """Count distinct incidents, and those that were ever P1, per opening hour and market.

    Streaming does not support distinct aggregations. Instead, each version is exploded into one
    row per count it contributes to, and the rows are deduplicated before aggregating.
    """
    p1_flags = F.when(is_p1(), F.lit([False, True])).otherwise(F.lit([False]))
    return (
        clean(log.dropna(subset=["incident_id", "opened_at"]), INCIDENTS)
        .select(
            truncate_to_hour(F.col("opened_at")).alias("hour_start"),
            "market",
            "incident_id",
            F.explode(p1_flags).alias("as_p1"),
        )
        .transform(distinct_rows)
        .groupBy("hour_start", "market")
        .agg(
            F.count_if(~F.col("as_p1")).alias("incidents"),
            F.count_if("as_p1").alias("p1_incidents"),
        )
    )


def alarm_hours(log: DataFrame) -> DataFrame:
    """Return the alarm count and the first and last alarm time per account and hour.

    An alarm is a distinct combination of account, incident and opening time.
    """
    alarms = distinct_rows(
        log.select("customer_account_id", "incident_id", "opened_at").dropna()
    )
    hour = truncate_to_hour(F.col("opened_at")).alias("hour_start")
    return alarms.groupBy("customer_account_id", hour).agg(
        F.min("opened_at").alias("first_opened_at"),
        F.max("opened_at").alias("last_opened_at"),
        F.count("*").alias("alarms"),
    )


def alarm_bursts(hourly_alarms: DataFrame) -> DataFrame:
    """Sessionize :func:`alarm_hours` into bursts. One input row per account and hour limits skew."""
    account_window = Window.partitionBy("customer_account_id").orderBy("hour_start")
    burst_cutoff = F.lag("last_opened_at").over(account_window) + F.lit(BURST_GAP)
    return (
        hourly_alarms.withColumn("after_pause", F.col("first_opened_at") > burst_cutoff)
        .withColumn("burst", F.count_if("after_pause").over(account_window))
        .groupBy("customer_account_id", "burst")
        .agg(
            F.min("first_opened_at").alias("first_opened_at"),
            F.max("last_opened_at").alias("last_opened_at"),
            F.sum("alarms").alias("alarms"),
        )
        .drop("burst")
    )
