"""Work lists for the console. Every sort uses a key as the tiebreaker, so results are deterministic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions import codes
from opslake.model import Model
from opslake.operators.joins import union_all
from opslake.operators.ordering import number_rows, top_rows
from opslake.plans.board import get_top_board_rows
from opslake.plans.overlay import get_live_incidents, get_mirrored_incidents
from opslake.schema import OPEN_STATUSES, WRITEBACK

MAX_HISTORY_ROWS = 100

_SUMMARY_COLUMNS = ("position", "incident_id", "title", "severity")


def triage_queue(
    model: Model,
    market: str | None = None,
    severity: str | None = None,
    statuses: Sequence[str] = OPEN_STATUSES,
    limit: int = 100,
) -> DataFrame:
    """Return the most urgent board rows using live status. Filters are applied before the limit."""
    filtered = get_live_incidents(model).filter(
        F.col("status").isin([status.upper() for status in statuses])
        & codes.matches_codes(market=market, severity=severity)
    )
    board = get_top_board_rows(filtered, model, codes.most_urgent_first(), limit)
    return top_rows(board, [*codes.most_urgent_first(), "technician_id"], limit).select(
        *_SUMMARY_COLUMNS,
        "incident_status",
        "ops_notes",
        "market",
        "service_type",
        "opened_at",
        "account_name",
        "technician_name",
    )


def open_incident_list(incidents: DataFrame) -> DataFrame:
    """Return all open incidents, numbered newest first."""
    open_incidents = incidents.filter(codes.is_open()).select(
        "incident_id",
        "title",
        "severity",
        "status",
        "market",
        "updated_at",
        "opened_at",
    )
    return number_rows(open_incidents, codes.newest_first()).drop("opened_at")


def technician_roster(technicians: DataFrame, market: str | None = None) -> DataFrame:
    """Return technicians numbered within each market by status, then by descending skill level."""
    filtered = technicians.filter(codes.matches_codes(market=market)).drop("updated_at")
    roster = number_rows(
        filtered, ["status", *codes.most_skilled_first()], within=["market"]
    )
    return roster.select(
        "market",
        "position",
        "technician_id",
        "technician_name",
        "status",
        "skill_level",
    )


def recent_open_incidents(model: Model, limit: int) -> DataFrame:
    """Return the most recent incidents whose live status is open."""
    recent = top_rows(
        get_live_incidents(model).filter(codes.is_open()), codes.newest_first(), limit
    )
    status = F.col("status").alias("incident_status")
    return recent.select(*_SUMMARY_COLUMNS, "market", status, "opened_at")


def newest_open_board_rows(model: Model, limit: int) -> DataFrame:
    """Build only the rows that :func:`recent_board_rows` needs, for use when no board is stored."""
    open_incidents = get_mirrored_incidents(model).filter(codes.is_open())
    return get_top_board_rows(open_incidents, model, codes.newest_first(), limit)


def recent_board_rows(board: DataFrame, limit: int) -> DataFrame:
    """Return the most recent open board rows, including their notes."""
    recent = top_rows(
        board.filter(codes.is_open("incident_status")), codes.newest_first(), limit
    )
    return recent.select(
        *_SUMMARY_COLUMNS, "incident_status", "market", "opened_at", "ops_notes"
    )


def recent_feed_incidents(model: Model, limit: int) -> DataFrame:
    """Return the most recent incidents from the live feeds, with their live status."""
    recent = top_rows(
        get_live_incidents(model).filter(codes.is_from_feed()),
        codes.newest_first(),
        limit,
    )
    return recent.select(
        *_SUMMARY_COLUMNS, "market", "status", "opened_at", "updated_at"
    )


def recent_edits(overlay: DataFrame, limit: int) -> DataFrame:
    """Return the overlay's most recently updated rows."""
    edits = overlay.select(*WRITEBACK.columns)
    return top_rows(edits, [F.desc("updated_at"), "incident_id"], limit)


def merged_history(overlays: Mapping[str, DataFrame], limit: int) -> DataFrame:
    """Return the most recently updated rows across named overlays; ``limit`` is clamped to 1-100."""
    combined = union_all(
        df.select(F.lit(name).alias("store"), *WRITEBACK.columns)
        for name, df in overlays.items()
    )
    order_cols = [F.desc("updated_at"), "incident_id", "store"]
    return top_rows(combined, order_cols, max(1, min(limit, MAX_HISTORY_ROWS)))


def recent_audit(audit: DataFrame, agent: str, limit: int) -> DataFrame:
    """Return the most recent audit entries for ``agent``."""
    entries = audit.filter(F.col("agent_name") == agent).drop("agent_name")
    return top_rows(entries, [F.desc("created_at"), "audit_id"], limit)
