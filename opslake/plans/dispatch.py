"""Validate a batch of technician dispatch requests and compute the resulting table changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.codes import is_available
from opslake.functions.text import empty_to_null, is_filled, fill_null
from opslake.model import Model
from opslake.operators.joins import (
    left_join_children,
    hot_parent_predicate,
    lookup_join,
    narrowed_for,
    anti_join,
)
from opslake.operators.keyed import earliest_by_key, latest_by_key
from opslake.plans.overlay import get_live_incidents
from opslake.schema import (
    BRIDGE,
    CONSOLE_USER,
    INCIDENTS,
    MIRROR,
    TECHNICIANS,
    TRIAGE_AGENT,
    WRITEBACK,
)

REQUEST_ORDER = ("requested_at", "request_id")

# Default note for a dispatched incident whose request has none; %s is the technician id.
DEFAULT_DISPATCH_NOTE = "Agent dispatch approved — %s assigned"


def get_incident_details(model: Model) -> DataFrame:
    """Select the incident fields an approver needs, for incidents in any status."""
    return get_live_incidents(model).selectExpr(
        "incident_id",
        "title",
        "severity",
        "status AS incident_status",
        "market AS incident_market",
        "service_type",
    )


def get_technician_details(model: Model) -> DataFrame:
    """Select the technician fields an approver needs."""
    return model.technicians.selectExpr(
        "technician_id",
        "technician_name",
        "market AS technician_market",
        "skill_level",
        "status AS technician_status",
    )


def filter_requested(requests: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """Filter ``details`` to rows whose ``key`` appears in ``requests``."""
    return details.join(requests.select(F.trim(key).alias(key)).distinct(), key)


def get_dispatch_context(model: Model, requests: DataFrame) -> DataFrame:
    """Look up each request's incident and technician. An unmatched one is all null, including its id."""
    request_keys = _trim_keys(requests).select("request_id", *BRIDGE.key)
    model = model.narrowed_for(
        request_keys, INCIDENTS.table, MIRROR, WRITEBACK, TECHNICIANS.table
    )
    enriched = _with_incident_and_technician(
        request_keys, get_incident_details(model), get_technician_details(model)
    )
    return enriched.select("request_id", "incident.*", "technician.*")


def validate_dispatch(model: Model, requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add a ``verdict`` and a ``warning`` flag for unavailable technicians.

    A busy technician or a closed incident does not block a dispatch, but a market mismatch does.
    """
    requests = _trim_keys(requests)
    model = model.narrowed_for(requests, INCIDENTS.table, TECHNICIANS.table)
    incidents = model.incidents.select("incident_id", "market")
    technicians = model.technicians.select("technician_id", "market", "status")
    enriched = _with_incident_and_technician(requests, incidents, technicians)
    verdict = (
        F.when(~_has_both_ids(), "missing_id")
        .when(F.col("incident").isNull(), "unknown_incident")
        .when(F.col("technician").isNull(), "unknown_technician")
        .when(
            ~F.col("incident.market").eqNullSafe(F.col("technician.market")),
            "market_mismatch",
        )
        .otherwise("accepted")
    )
    warning = is_accepted() & ~is_available("technician.status").eqNullSafe(True)
    validated = enriched.withColumn("verdict", verdict)
    return validated.select(*requests.columns, "verdict", warning.alias("warning"))


def is_accepted() -> Column:
    """Return whether the request passed :func:`validate_dispatch`."""
    return F.col("verdict") == "accepted"


def build_proposed_rows(bridge: DataFrame, requests: DataFrame) -> DataFrame:
    """Build a bridge row for each pending incident-technician pair not already in the bridge."""
    pending = _trim_keys(requests).filter(F.col("approved").isNull() & _has_both_ids())
    earliest_requests = earliest_by_key(pending, BRIDGE.key, REQUEST_ORDER)
    return anti_join(
        _build_assignments(earliest_requests, "PROPOSED", TRIAGE_AGENT),
        bridge,
        BRIDGE.key,
    )


def build_confirmed_rows(bridge: DataFrame, approved: DataFrame) -> DataFrame:
    """Build confirmed bridge rows for each approved pair: one per existing row, and at least one."""
    latest_requests = latest_by_key(approved, BRIDGE.key, REQUEST_ORDER)
    confirmed = _build_assignments(latest_requests, "CONFIRMED", CONSOLE_USER)
    existing_keys = narrowed_for(approved, bridge.select(*BRIDGE.key), BRIDGE.key)
    return left_join_children(
        confirmed,
        existing_keys,
        BRIDGE.key,
        hot_parent_predicate(existing_keys, BRIDGE.key),
    )


def build_dispatched_rows(approved: DataFrame) -> DataFrame:
    """Build a writeback row from each incident's latest approved request."""
    default_note = F.format_string(DEFAULT_DISPATCH_NOTE, "technician_id")
    return latest_by_key(approved, ["incident_id"], REQUEST_ORDER).select(
        "incident_id",
        F.lit("DISPATCHED").alias("status"),
        F.coalesce(empty_to_null("ops_notes"), default_note).alias("ops_notes"),
        F.col("requested_at").alias("updated_at"),
        fill_null("requested_by", CONSOLE_USER).alias("updated_by"),
    )


def _trim_keys(requests: DataFrame) -> DataFrame:
    return requests.withColumns({key: F.trim(key) for key in BRIDGE.key})


def _has_both_ids() -> Column:
    return is_filled("incident_id") & is_filled("technician_id")


def _build_assignments(
    requests: DataFrame, status: str, default_author: str
) -> DataFrame:
    return requests.select(
        *BRIDGE.key,
        F.lit(status).alias("assignment_status"),
        F.col("requested_at").alias("assigned_at"),
        fill_null("requested_by", default_author).alias("assigned_by"),
    )


def _with_incident_and_technician(
    requests: DataFrame, incidents: DataFrame, technicians: DataFrame
) -> DataFrame:
    """Deduplicate requests and add ``incident`` and ``technician`` structs, null when unmatched."""
    enriched = requests.distinct()
    for entity_name, df in {"incident": incidents, "technician": technicians}.items():
        lookup = df.select(f"{entity_name}_id", F.struct("*").alias(entity_name))
        enriched = lookup_join(
            enriched, lookup, [f"{entity_name}_id"], drawn_from=requests
        )
    return enriched
