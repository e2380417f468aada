"""Predictions, forecasts and theme clustering based on historical incidents."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from opslake.clock import AS_OF, days_before, month_start
from opslake.learning import forecast, predictions, themes
from opslake.model import Model


def predict_severity(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    cutoff: date | None = None,
    max_iterations: int = predictions.MAX_PASSES,
) -> DataFrame:
    """Predict the severity of each incident opened this month, or since ``cutoff``.

    Training runs until convergence and warns if it reaches ``max_iterations`` first.
    """
    incidents = Model.open(spark, source, as_of).incidents
    return predictions.predict_severity(
        incidents, cutoff or month_start(as_of), max_iterations
    )


def predict_resolution_hours(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    cutoff: date | None = None,
    max_iterations: int = predictions.MAX_PASSES,
) -> DataFrame:
    """Predict the hours to resolve each incident opened this month, or since ``cutoff``.

    Training runs until convergence and warns if it reaches ``max_iterations`` first.
    """
    incidents = Model.open(spark, source, as_of).incidents
    return predictions.predict_resolution_hours(
        incidents, cutoff or month_start(as_of), max_iterations
    )


def forecast_daily_incidents(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    start: date | None = None,
    days: int = 14,
    history_days: int = 99,
) -> DataFrame:
    """Forecast daily incident volume per market for ``days`` days to support staffing.

    The model is trained on the ``history_days`` days before ``start``. By default the forecast
    covers the most recent days, so it can be backtested against the actual counts in the output.
    """
    start = start or days_before(as_of, days)
    history_start = start - timedelta(days=history_days)
    incidents = Model.open(spark, source, as_of).incidents
    return forecast.forecast_daily_incidents(incidents, history_start, start, days)


def incident_themes(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    num_clusters: int = 48,
    max_rounds: int = 3,
    max_iterations: int = 50,
) -> DataFrame:
    """Return each incident's recurring fault theme and its keywords for problem management.

    Each round groups incidents into ``num_clusters`` clusters, running until convergence or
    ``max_iterations``. Incidents that fit no cluster are reclustered, for up to ``max_rounds``
    rounds. Reaching either limit is logged.
    """
    incidents = Model.open(spark, source, as_of).incidents
    return themes.incident_themes(incidents, num_clusters, max_rounds, max_iterations)
