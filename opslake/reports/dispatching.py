"""Read-only reports that support dispatch decisions without modifying assignments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from opslake.clock import AS_OF
from opslake.model import Model
from opslake.plans import dispatch, staffing
from opslake.schema import BRIDGE, DISPATCH_REQUESTS


def validate_dispatch(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Validate each dispatch request, adding a warning if the technician is unavailable."""
    model = Model.open(spark, source, as_of)
    requests = model.table(DISPATCH_REQUESTS).select("request_id", *BRIDGE.key)
    return dispatch.validate_dispatch(model, requests)


def lookup_dispatch_context(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the incident and technician details an approver needs for each dispatch request."""
    model = Model.open(spark, source, as_of)
    return dispatch.get_dispatch_context(model, model.table(DISPATCH_REQUESTS))


def lookup_incidents(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the distinct incidents referenced by dispatch requests, regardless of status."""
    model = Model.open(spark, source, as_of)
    details = dispatch.get_incident_details(model)
    return dispatch.filter_requested(
        model.table(DISPATCH_REQUESTS), details, "incident_id"
    )


def lookup_technicians(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the distinct technicians referenced by dispatch requests."""
    model = Model.open(spark, source, as_of)
    details = dispatch.get_technician_details(model)
    return dispatch.filter_requested(
        model.table(DISPATCH_REQUESTS), details, "technician_id"
    )


def recommend_for_incidents(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    limit: int = 1,
    min_skill: str | None = None,
) -> DataFrame:
    """Recommend the best available local technician for each open incident.

    The same technician may be recommended for multiple incidents.
    """
    return staffing.recommend_for_incidents(
        Model.open(spark, source, as_of), limit, min_skill
    )


def allocate_technicians(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Match waiting incidents one-to-one with available technicians until none remain."""
    return staffing.allocate_technicians(Model.open(spark, source, as_of))


def assignment_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group technicians who share active incidents and must be rescheduled together."""
    return staffing.assignment_groups(Model.open(spark, source).bridge)
