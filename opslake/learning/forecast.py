"""Forecast daily incident volume per market as a linear trend times weekday seasonality.

Incidents are aggregated once to a single row per market and day. All markets are then fitted
in parallel with window aggregates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslake.runtime.scratch import materialize

# A market's own seasonality outweighs the global prior above this many incidents per weekday.
PATTERN_PRIOR = 500

# A day that exceeds this multiple of the initial fit by more than random noise is an outlier
# (a storm). Storms are unpredictable, so the final fit excludes them.
STORM_FACTOR = 1.25
STORM_DEVIATIONS = 3


def forecast_daily_incidents(
    incidents: DataFrame, history_start: date, forecast_start: date, horizon_days: int
) -> DataFrame:
    """Forecast ``horizon_days`` days per market from prior history, alongside the actual counts."""
    series = materialize(
        _build_daily_series(incidents, history_start, forecast_start, horizon_days)
    )
    outlier_threshold = STORM_FACTOR * F.col("fit") + STORM_DEVIATIONS * F.sqrt(
        F.col("fit") + 1
    )
    masked_observed = F.when(F.col("observed") <= outlier_threshold, F.col("observed"))
    masked_series = (
        _fit(series).withColumn("observed", masked_observed).select(*series.columns)
    )
    return (
        _fit(materialize(masked_series))
        .filter(F.col("day") >= F.lit(forecast_start))
        .select("market", "day", "actual_count", F.col("fit").alias("forecast_count"))
    )


def _build_daily_series(
    incidents: DataFrame, history_start: date, forecast_start: date, horizon_days: int
) -> DataFrame:
    """Build a zero-filled daily series for each market that has history.

    ``observed`` is null over the forecast horizon.
    """
    first_day = F.lit(history_start)
    last_day = F.lit(forecast_start + timedelta(days=horizon_days - 1))
    in_history = F.col("day") < F.lit(forecast_start)
    counts = (
        incidents.select("market", F.col("opened_at").cast("date").alias("day"))
        .filter(F.col("market").isNotNull() & F.col("day").between(first_day, last_day))
        .groupBy("market", "day")
        .count()
    )
    counts_by_day = F.map_from_entries(F.collect_list(F.struct("day", "count")))
    markets = counts.groupBy("market").agg(
        counts_by_day.alias("by_day"), F.max(in_history).alias("known")
    )
    actual = F.coalesce(F.try_element_at("by_day", "day"), F.lit(0))
    return (
        markets.filter("known")
        .select(
            "*", F.posexplode(F.sequence(first_day, last_day)).alias("elapsed", "day")
        )
        .select(
            "market",
            "day",
            "elapsed",
            F.weekday("day").alias("weekday"),
            actual.alias("actual_count"),
            F.when(in_history, actual.cast("double")).alias("observed"),
        )
    )


def _fit(series: DataFrame) -> DataFrame:
    """Fit trend and seasonality to the ``observed`` values and add a ``fit`` for every day."""
    global_mean = series.agg(F.avg("observed")).scalar()
    global_pattern = series.groupBy("weekday").agg(F.avg("observed").alias("mean"))
    global_pattern = global_pattern.select(
        "weekday", F.try_divide("mean", global_mean).alias("shared_pattern")
    )

    market_window = Window.partitionBy("market")
    weekday_window = Window.partitionBy("market", "weekday")
    observed_total = F.sum("observed").over(weekday_window) + PATTERN_PRIOR * F.col(
        "shared_pattern"
    )
    expected_total = (
        F.count("observed").over(weekday_window) * F.col("mean") + PATTERN_PRIOR
    )
    deseasonalized = F.try_divide("observed", "pattern")
    slope = F.regr_slope(deseasonalized, "elapsed").over(market_window)
    trend = F.regr_intercept(deseasonalized, "elapsed").over(
        market_window
    ) + slope * F.col("elapsed")
    return (
        series.join(global_pattern, "weekday")
        .withColumn("mean", F.avg("observed").over(market_window))
        .withColumn("pattern", F.coalesce(observed_total / expected_total, F.lit(1.0)))
        .withColumn(
            "fit", F.greatest(F.coalesce(trend, "mean"), F.lit(0.0)) * F.col("pattern")
        )
    )
