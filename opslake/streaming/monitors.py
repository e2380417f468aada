"""Streams that monitor the incident feed for data quality, volume and alarm bursts."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from opslake.clock import REFRESH_INTERVAL
from opslake.plans import feed
from opslake.schema import INCIDENTS, TableSpec
from opslake.sources.lake import Lake
from opslake.streaming.runner import AVAILABLE_NOW, Pace, Stream


def stream_rule_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    allowance: timedelta = REFRESH_INTERVAL,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain counts, per landing day, of incident versions that violate a rule or arrive late."""
    lake = Lake.for_job(spark, source, target)
    stream = Stream(lake, INCIDENTS.log, "daily_rule_counts", pace)
    count_violations = partial(feed.daily_rule_counts, allowance=allowance)
    spec = _infer_table_spec(
        count_violations(stream.rows()), stream.name, "landing_day"
    )
    stream.run_updates(count_violations, partial(lake.upsert, spec))
    return lake.read(spec)


def stream_hourly_intake(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain counts of incidents opened per hour and market. Later versions are not counted."""
    lake = Lake.for_job(spark, source, target)
    stream = Stream(lake, INCIDENTS.log, "hourly_intake", pace)
    spec = _infer_table_spec(
        feed.hourly_intake(stream.rows()), stream.name, "hour_start", "market"
    )
    stream.run_updates(feed.hourly_intake, partial(lake.upsert, spec))
    return lake.read(spec)


def stream_alarm_bursts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each account's incidents into bursts, so that one outage is handled as one case.

    A late alarm can merge two bursts, so bursts are recomputed for every account in a batch.
    This needs only the account's hourly aggregates, not its raw alarms.
    """
    lake = Lake.for_job(spark, source, target)
    account_key = "customer_account_id"
    stream = Stream(lake, INCIDENTS.log, "alarm_bursts", pace)
    hourly_df = feed.alarm_hours(stream.rows())
    hourly_spec = _infer_table_spec(hourly_df, "alarm_hours", account_key, "hour_start")
    bursts_spec = _infer_table_spec(
        hourly_df.drop("hour_start"), stream.name, account_key
    )

    def recompute_bursts(changed_df: DataFrame) -> None:
        lake.upsert(hourly_spec, changed_df)
        affected_df = lake.read(hourly_spec).join(
            changed_df.select(account_key).distinct(), account_key, "left_semi"
        )
        lake.upsert(bursts_spec, feed.alarm_bursts(affected_df))

    stream.run_updates(feed.alarm_hours, recompute_bursts)
    return lake.read(bursts_spec)


def _infer_table_spec(df: DataFrame, name: str, *key_columns: str) -> TableSpec:
    return TableSpec(name, dict(df.dtypes), key_columns, optional=True)
