"""List reports for the operator console."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.clock import AS_OF
from opslake.model import Model
from opslake.plans import lists
from opslake.schema import (
    BOARD,
    INCIDENTS,
    MIRROR,
    OPEN_STATUSES,
    TECHNICIANS,
    TRIAGE_AGENT,
    WRITEBACK,
)
from opslake.sources.lake import Lake
from opslake.sources.rows import empty_table


def triage_queue(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    market: str | None = None,
    severity: str | None = None,
    statuses: Sequence[str] = OPEN_STATUSES,
    limit: int = 100,
    layer: str = "writeback",
) -> DataFrame:
    """Return the most urgent open rows of the dispatch board, with console edits applied.

    If ``layer`` is 'mirror', the writeback is ignored and the queue uses only the mirror status.
    """
    if layer not in ("writeback", "mirror"):
        raise ValueError(f"The top layer is 'writeback' or 'mirror', not {layer!r}.")
    model = Model.open(spark, source, as_of)
    if layer == "mirror":
        model = model.with_tables({WRITEBACK: empty_table(spark, WRITEBACK)})
    return lists.triage_queue(model, market, severity, statuses, limit)


def open_incident_list(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return all incidents that are open by feed status, numbered newest first."""
    return lists.open_incident_list(Model.open(spark, source, as_of).incidents)


def technician_roster(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    market: str | None = None,
) -> DataFrame:
    """List each market's technicians by status, most skilled first."""
    return lists.technician_roster(Model.open(spark, source, as_of).technicians, market)


def recent_open_incidents(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF, limit: int = 10
) -> DataFrame:
    """Return the most recent open incidents, with console edits applied."""
    return lists.recent_open_incidents(Model.open(spark, source, as_of), limit)


def recent_board_rows(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF, limit: int = 20
) -> DataFrame:
    """Return the most recent open rows of the dispatch board."""
    lake = Lake.open(spark, source)
    if lake.has(BOARD):
        return lists.recent_board_rows(lake.read(BOARD), limit)
    # The output has no technician columns, so compute the board with an empty technicians table.
    table_overrides = {TECHNICIANS.table: empty_table(spark, TECHNICIANS.table)}
    model = Model.from_lake(lake, as_of).with_tables(table_overrides)
    return lists.recent_board_rows(lists.newest_open_board_rows(model, limit), limit)


def recent_feed_incidents(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF, limit: int = 15
) -> DataFrame:
    """Return the most recent incidents from the live feeds, in any status."""
    return lists.recent_feed_incidents(Model.open(spark, source, as_of), limit)


def recent_ops_edits(spark: SparkSession, source: str, *, limit: int = 12) -> DataFrame:
    """Return the mirror's most recent rows, with its row count and the landed incident count."""
    lake = Lake.open(spark, source)
    mirror = lake.read(MIRROR)
    landed_ids = lake.read(INCIDENTS.log).select("incident_id").distinct()
    dfs_to_count = {"store_rows": mirror, "incident_rows": landed_ids}
    return lists.recent_edits(mirror, limit).withColumns(
        {name: df.agg(F.count("*")).scalar() for name, df in dfs_to_count.items()}
    )


def merged_ops_history(
    spark: SparkSession, source: str, *, limit: int = 25
) -> DataFrame:
    """Return the most recent rows across the mirror and the writeback, labeled by source store."""
    model = Model.open(spark, source)
    return lists.merged_history(
        {"mirror": model.mirror, "writeback": model.writeback}, limit
    )


def recent_audit(
    spark: SparkSession, source: str, *, agent: str = TRIAGE_AGENT, limit: int = 15
) -> DataFrame:
    """Return an agent's most recent audit entries."""
    return lists.recent_audit(Model.open(spark, source).audit, agent, limit)
