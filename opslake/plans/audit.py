"""The audit trail of the triage agent's tool calls.

An entry's id is a hash of the call it records, so a retry produces the same ids and
:func:`filter_new_entries` drops the duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.text import empty_to_null, fill_null
from opslake.operators.joins import lookup_join, anti_join
from opslake.schema import AUDIT, CONSOLE_USER, TRIAGE_AGENT

# The agent's tool names, as they appear in calls and in the audit log.
SEARCH_TOOL = "search_incidents"
RECOMMEND_TOOL = "recommend_technician"
HEALTH_TOOL = "summarize_market_health"
ASSIGN_TOOL = "assign_technician"
UPDATE_STATUS_TOOL = "update_incident_status"


def get_tool_calls(calls: DataFrame, tool_name: str) -> DataFrame:
    """Return the distinct calls to the given tool."""
    return calls.filter(F.col("tool_name") == tool_name).distinct()


def build_call_entries(
    calls: DataFrame, arg_names: Sequence[str], results: DataFrame, label: str
) -> DataFrame:
    """Build one audit entry per read-only tool call, recording its arguments and result count."""
    formatted_args = (
        F.concat(F.lit(f"{name}="), empty_to_null(name)) for name in arg_names
    )
    calls_with_counts = calls.join(
        results.groupBy("call_id").count(), "call_id", "left"
    )
    call_details = calls_with_counts.select(
        "call_id",
        "tool_name",
        "user_id",
        F.concat_ws(" ", "tool_name", *formatted_args).alias("query_text"),
        F.format_string(f"%d {label} shown", F.coalesce("count", F.lit(0))).alias(
            "result_summary"
        ),
        F.col("called_at").alias("created_at"),
    )
    return _build_entries(call_details, "call_id")


def build_dispatch_entries(accepted_requests: DataFrame) -> DataFrame:
    """Build audit entries for each request: two if approved, one if pending, none if denied."""

    def make_call(tool_name: str, query: Column, summary: str) -> Column:
        return F.struct(
            F.lit(tool_name).alias("tool_name"),
            query.alias("query_text"),
            F.lit(summary).alias("result_summary"),
        )

    status_query = F.format_string("incident_id=%s, status=DISPATCHED", "incident_id")
    executed = F.array(
        make_call(ASSIGN_TOOL, _format_assignment(), "Assignment confirmed"),
        make_call(UPDATE_STATUS_TOOL, status_query, "Incident marked as dispatched"),
    )
    proposed = F.array(
        make_call(
            ASSIGN_TOOL,
            F.concat(F.lit("PROPOSED "), _format_assignment()),
            "Awaiting approval",
        )
    )
    calls = F.when(F.col("approved"), executed).when(
        F.col("approved").isNull(), proposed
    )
    call_details = accepted_requests.select(
        "request_id",
        F.inline(calls),
        F.col("requested_by").alias("user_id"),
        F.col("requested_at").alias("created_at"),
    )
    return _build_entries(call_details, "request_id")


def filter_new_entries(audit: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the entries that are not already in the audit log."""
    return anti_join(entries, audit, AUDIT.key)


def assignment_coverage(bridge: DataFrame, audit: DataFrame) -> DataFrame:
    """Count confirmed assignments with and without an audit entry, grouped by ``assigned_by``."""
    confirmed = bridge.filter(F.col("assignment_status") == "CONFIRMED").select(
        "assigned_by",
        "incident_id",
        "technician_id",
        _format_assignment().alias("query_text"),
    )
    logged = (
        audit.filter(F.col("tool_name") == ASSIGN_TOOL).select("query_text").distinct()
    )
    logged = logged.withColumn("logged", F.lit(True))
    return (
        lookup_join(confirmed.distinct(), logged, ["query_text"], drawn_from=confirmed)
        .groupBy("assigned_by")
        .agg(F.count("*").alias("confirmed"), F.count("logged").alias("audited"))
        .withColumn("unaudited", F.col("confirmed") - F.col("audited"))
    )


def _format_assignment() -> Column:
    return F.format_string(
        "incident_id=%s, technician_id=%s", "incident_id", "technician_id"
    )


def _build_entries(call_details: DataFrame, id_col: str) -> DataFrame:
    key = F.concat_ws(
        "\n", F.col(id_col).cast("string"), "tool_name", "created_at", "query_text"
    )
    return call_details.select(
        id_col,
        "tool_name",
        F.sha2(key, 256).alias("audit_id"),
        F.lit(TRIAGE_AGENT).alias("agent_name"),
        fill_null("user_id", CONSOLE_USER).alias("user_id"),
        "query_text",
        "result_summary",
        "created_at",
    )
