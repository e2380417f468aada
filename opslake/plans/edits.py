"""Compute the table changes for a batch of operator status edits.

Each function returns only the changed rows, and gives the same result as applying the edits
sequentially. Edits are last-write-wins, so only the latest edit per incident is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions.text import is_filled, fill_null
from opslake.model import Model
from opslake.operators.joins import lookup_join, narrowed_for
from opslake.operators.keyed import latest_by_key, get_updated_rows
from opslake.schema import CONSOLE_USER, INCIDENTS, TRIAGE_AGENT, UNDISPATCHED_STATUSES

EDIT_ORDER = ("edited_at", "edit_id")


def filter_valid_edits(edits: DataFrame) -> DataFrame:
    """Keep edits that have an incident id and a status. Neither value is validated further."""
    return edits.filter(F.col("incident_id").isNotNull() & is_filled("status"))


def rejected_edits(edits: DataFrame) -> DataFrame:
    """Return the distinct invalid edits with a rejection ``reason``."""
    reason = F.when(F.col("incident_id").isNull(), "missing_incident_id").when(
        ~is_filled("status"), "missing_status"
    )
    return edits.withColumn("reason", reason).dropna(subset="reason").distinct()


def writeback_rows(edits: DataFrame) -> DataFrame:
    """Build a writeback row from each incident's latest valid edit. Also supports streaming input."""
    row = F.struct(
        F.upper("status").alias("status"),
        "ops_notes",
        F.col("edited_at").alias("updated_at"),
        fill_null("edited_by", CONSOLE_USER).alias("updated_by"),
    )
    latest_row = F.max_by(row, F.struct(*EDIT_ORDER)).alias("last")
    return (
        filter_valid_edits(edits)
        .groupBy("incident_id")
        .agg(latest_row)
        .select("incident_id", "last.*")
    )


def build_agent_status_rows(mirror: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the mirror rows that result from applying ``edits`` under the agent's rules.

    An edit with notes is an upsert. An edit without notes only updates an existing row and keeps
    its notes. Each row gets the latest status and the latest non-empty notes; inserts require notes.
    """
    sort_key = F.struct(*EDIT_ORDER)
    per_incident = (
        filter_valid_edits(edits)
        .groupBy("incident_id")
        .agg(
            F.max_by(F.struct("status", "edited_at", "edited_by"), sort_key).alias(
                "last"
            ),
            F.max_by("ops_notes", F.when(is_filled("ops_notes"), sort_key)).alias(
                "new_notes"
            ),
        )
    )
    existing = mirror.selectExpr(
        "incident_id", "assigned_technician_id", "ops_notes", "true AS held"
    )
    return (
        per_incident.join(
            narrowed_for(edits, existing, ["incident_id"]), "incident_id", "left"
        )
        .filter(F.col("held") | F.col("new_notes").isNotNull())
        .select(
            "incident_id",
            "last.status",
            "assigned_technician_id",
            F.coalesce("new_notes", "ops_notes").alias("ops_notes"),
            F.col("last.edited_at").alias("updated_at"),
            fill_null("last.edited_by", TRIAGE_AGENT).alias("updated_by"),
        )
    )


def build_reassigned_rows(mirror: DataFrame, edits: DataFrame) -> DataFrame:
    """Return existing mirror rows updated from their latest edit that specifies a technician."""
    latest_edits = latest_by_key(
        edits.dropna(subset="technician_id"), ["incident_id"], EDIT_ORDER
    )
    updates = latest_edits.selectExpr(
        "incident_id",
        "technician_id AS assigned_technician_id",
        "edited_at AS updated_at",
        "edited_by AS updated_by",
    )
    return get_updated_rows(mirror, updates, ["incident_id"])


def expand_status_changes(model: Model, edits: DataFrame) -> DataFrame:
    """Build a full incident version for each edit to an undispatched incident.

    Every edit is evaluated against the pre-batch state. An already assigned technician is kept.
    """
    incidents = model.narrowed_for(edits, INCIDENTS.table).incidents
    undispatched = incidents.filter(F.col("status").isin(*UNDISPATCHED_STATUSES))
    base_rows = undispatched.drop("status", "ops_notes", "resolved_at", "updated_at")
    changes = filter_valid_edits(edits).drop("edited_by").distinct()
    versions = lookup_join(
        changes, base_rows, ["incident_id"], "inner", drawn_from=edits
    ).withColumns(
        {
            "assigned_technician_id": F.coalesce(
                "assigned_technician_id", "technician_id"
            ),
            "resolved_at": F.lit(None).cast(INCIDENTS.table.types["resolved_at"]),
            "updated_at": F.col("edited_at"),
        }
    )
    return versions.select("edit_id", *INCIDENTS.table.columns)
