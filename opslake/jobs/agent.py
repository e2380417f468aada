"""Batch jobs that process and audit the triage agent's tool calls and dispatch requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.clock import AS_OF
from opslake.model import Model
from opslake.operators.joins import lookup_join
from opslake.plans import audit, dispatch, search, staffing
from opslake.runtime.scratch import materialize
from opslake.runtime.threads import run_concurrently
from opslake.schema import AUDIT, BRIDGE, DISPATCH_REQUESTS, TRIAGE_CALLS, WRITEBACK
from opslake.sources.lake import Lake


def search_incidents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = AS_OF,
    limit: int = 25,
) -> DataFrame:
    """Return the most urgent matching open incidents for each search call.

    Results are saved to ``search_answers``, and each call is audited with its result count.
    """
    lake = Lake.for_job(spark, source, target)
    calls = audit.get_tool_calls(lake.seed.read(TRIAGE_CALLS), audit.SEARCH_TOOL)
    matches = search.search_incidents(Model.from_lake(lake, as_of), calls, limit)
    results = lake.save("search_answers", matches)
    arg_columns = ["market", "severity", "keyword"]
    _append_audit_entries(
        lake, audit.build_call_entries(calls, arg_columns, results, "matches")
    )
    return results


def recommend_technicians(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = AS_OF,
    limit: int = 5,
) -> DataFrame:
    """Recommend the most skilled available technicians in each tool call's market.

    Results are saved to ``technician_answers``, and each call that specifies a market is audited.
    """
    lake = Lake.for_job(spark, source, target)
    calls = audit.get_tool_calls(lake.seed.read(TRIAGE_CALLS), audit.RECOMMEND_TOOL)
    recommendations = staffing.recommend_technicians(
        Model.from_lake(lake, as_of).technicians, calls, limit
    )
    results = lake.save("technician_answers", recommendations)
    market_calls = staffing.normalize_market_calls(calls)
    arg_columns = ["market", "min_skill_level"]
    _append_audit_entries(
        lake,
        audit.build_call_entries(market_calls, arg_columns, results, "technicians"),
    )
    return results


def propose_assignments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert pending dispatch requests into the bridge table as proposals, and return the table.

    Incident-technician pairs already in the table are skipped, regardless of status.
    """
    lake = Lake.for_job(spark, source, target)
    requests = lake.seed.read(DISPATCH_REQUESTS)
    lake.insert(BRIDGE, dispatch.build_proposed_rows(lake.read(BRIDGE), requests))
    return lake.read(BRIDGE)


def approve_dispatch(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Apply approved dispatches: confirm the assignment, update the incident and audit both.

    Invalid requests are skipped and saved to ``rejected_requests``. All writes are idempotent, so
    rerunning an interrupted job completes it. The audit trail is written last so that it never
    records an unapplied change. Returns the bridge table joined with the writeback table.
    """
    lake = Lake.for_job(spark, source, target)
    validated = _validate_batch(lake, as_of)
    approved = validated.filter(dispatch.is_accepted() & F.col("approved"))
    run_concurrently(
        spark,
        lambda: lake.save(
            "rejected_requests", validated.filter(~dispatch.is_accepted())
        ),
        lambda: lake.upsert(
            BRIDGE, dispatch.build_confirmed_rows(lake.read(BRIDGE), approved)
        ),
        lambda: lake.upsert(WRITEBACK, dispatch.build_dispatched_rows(approved)),
    )
    _append_audit_entries(lake, audit.build_dispatch_entries(approved))
    writeback = lake.read(WRITEBACK).selectExpr(
        "incident_id", "status AS writeback_status", "ops_notes AS writeback_notes"
    )
    return lookup_join(lake.read(BRIDGE), writeback, ["incident_id"])


def dispatch_audit_trail(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write and return tool call audit entries for valid proposed and approved dispatches."""
    lake = Lake.for_job(spark, source, target)
    entries = audit.build_dispatch_entries(
        _validate_batch(lake, as_of).filter(dispatch.is_accepted())
    )
    _append_audit_entries(lake, entries)
    return entries


def _validate_batch(lake: Lake, as_of: datetime) -> DataFrame:
    """Validate dispatch requests and materialize the result so all writes see the same rows."""
    requests = lake.seed.read(DISPATCH_REQUESTS)
    return materialize(
        dispatch.validate_dispatch(Model.from_lake(lake, as_of), requests)
    )


def _append_audit_entries(lake: Lake, entries: DataFrame) -> None:
    lake.append(AUDIT, audit.filter_new_entries(lake.read(AUDIT), entries))
