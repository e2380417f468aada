"""Percentiles, distinct counts and heavy hitters, all merged from partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions.times import fractional_hours, week_start
from opslake.operators.checks import total
from opslake.operators.joins import union_all

# The relative rank error of each percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# A HyperLogLog sketch with 2 ** 15 registers has a standard error of about 0.6%.
SKETCH_BITS = 15


def resolution_time_percentiles(incidents: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 resolution time in hours, per market and severity."""
    opened_at = F.col("opened_at")
    resolved_at = F.col("resolved_at")
    hours = fractional_hours(opened_at, resolved_at)
    estimates = F.percentile_approx(
        hours, list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        incidents.filter(resolved_at >= opened_at)
        .groupBy("market", "severity")
        .agg(
            F.count("*").alias("incident_count"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def estimate_affected_accounts(incidents: DataFrame) -> DataFrame:
    """Count incidents and estimate distinct accounts per market and week, per market and overall.

    HLL sketches are built once per market and week, then merged for the coarser levels.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("customer_account_id"), SKETCH_BITS)
    weekly = (
        incidents.dropna(subset=["customer_account_id", "opened_at"])
        .groupBy("market", week_start(F.col("opened_at")).alias("week_start"))
        .agg(F.count("*").alias("incident_count"), sketch.alias("accounts"))
    )
    grouping_sets = {
        "market_week": ["market", "week_start"],
        "market": ["market"],
        "all": [],
    }
    return union_all(
        weekly.groupBy(*group_cols)
        .agg(
            total("incident_count").alias("incident_count"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias(
                "accounts_estimate"
            ),
        )
        .select(F.lit(level).alias("level"), "*")
        for level, group_cols in grouping_sets.items()
    )


def noisy_accounts(log: DataFrame, min_pct: float = 1.0) -> DataFrame:
    """Return accounts with at least ``min_pct`` percent of the log rows that have an account id.

    Exact counts are cheap because each task partially aggregates before the shuffle.
    """
    account_rows = log.filter(F.col("customer_account_id").isNotNull())
    counts = account_rows.groupBy("customer_account_id").agg(
        F.count("*").alias("rows_estimate")
    )
    with_total = counts.withColumn(
        "total_rows", account_rows.agg(F.count("*")).scalar()
    )
    return with_total.filter(
        F.col("rows_estimate") * 100 >= F.col("total_rows") * min_pct
    )
