"""Predict the severity and resolution time of new incidents."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.times import fractional_hours, timestamp_literal
from opslake.learning.features import terms, with_features
from opslake.runtime.scratch import materialize
from opslake.schema import SEVERITIES

log = logging.getLogger(__name__)

# Training has converged when an iteration's relative improvement falls below this value.
TOLERANCE = 1e-4
MAX_PASSES = 100


def predict_severity(
    incidents: DataFrame, cutoff: date, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Predict a severity and its probability for each incident opened on or after ``cutoff``.

    Trains a logistic regression on the text, service and market of earlier incidents. Without
    training data, falls back to the lowest severity with uniform probability.
    """
    severities = F.lit(list(SEVERITIES))
    has_label = (F.col("opened_at") < timestamp_literal(cutoff)) & F.col(
        "severity"
    ).isin(*SEVERITIES)
    label = F.when(has_label, F.array_position(severities, F.col("severity")) - 1.0)
    input_terms = terms({"service": "service_type", "market": "market"})
    train_df, scoring_df = _split_labelled_and_new(
        incidents, cutoff, input_terms, label
    )

    if train_df.isEmpty():
        prediction = F.lit(SEVERITIES[-1])
        confidence = F.lit(1 / len(SEVERITIES))
    else:
        estimator = LogisticRegression(family="multinomial", regParam=0.05)
        scoring_df = _fit(estimator, train_df, max_passes).transform(scoring_df)
        prediction = F.get(severities, F.col("prediction").cast("int"))
        confidence = F.array_max(vector_to_array(F.col("probability")))
    return scoring_df.select(
        "incident_id",
        prediction.alias("predicted_severity"),
        confidence.alias("confidence"),
    )


def predict_resolution_hours(
    incidents: DataFrame, cutoff: date, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Predict the hours to resolution for each incident opened on or after ``cutoff``.

    Trains a linear regression on incidents resolved before the cutoff. Resolution times are
    long-tailed, so the label is log-transformed, which targets the median rather than the mean.
    Predictions are clipped to the training range, and are zero if there is no training data.
    """
    opened = F.col("opened_at")
    resolved = F.col("resolved_at")
    has_label = (resolved >= opened) & (resolved < timestamp_literal(cutoff))
    label = F.when(has_label, F.log1p(fractional_hours(opened, resolved)))
    input_terms = terms(
        {
            "severity": "severity",
            "service": "service_type",
            "market": "market",
            "weekday": F.weekday(opened),
            "hour": F.hour(opened),
        }
    )
    train_df, scoring_df = _split_labelled_and_new(
        incidents, cutoff, input_terms, label
    )

    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        log_hours = F.lit(max_label or 0.0)
    else:
        estimator = LinearRegression(solver="l-bfgs", regParam=0.05)
        scoring_df = _fit(estimator, train_df, max_passes).transform(scoring_df)
        log_hours = F.greatest(
            F.least("prediction", F.lit(max_label)), F.lit(min_label)
        )
    return scoring_df.select("incident_id", F.expm1(log_hours).alias("predicted_hours"))


def _fit(estimator: Estimator, train_df: DataFrame, max_passes: int) -> Model:
    model = estimator.setTol(TOLERANCE).setMaxIter(max_passes).fit(train_df)
    if model.summary.totalIterations >= max_passes:
        log.warning(
            "The fit had not settled after %d passes; raise max_passes", max_passes
        )
    return model


def _split_labelled_and_new(
    incidents: DataFrame, cutoff: date, input_terms: Column, label: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the labelled rows and the new rows to score, scanning ``incidents`` only once."""
    is_new = (F.col("opened_at") >= timestamp_literal(cutoff)) & F.col(
        "incident_id"
    ).isNotNull()
    df = incidents.select(
        "incident_id", input_terms, label.alias("label"), is_new.alias("is_new")
    )
    df = with_features(materialize(df))
    return df.filter(F.col("label").isNotNull()), df.filter("is_new")
