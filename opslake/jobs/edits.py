"""Idempotent jobs that apply a batch of operator status edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslake.operators.joins import flag_matches
from opslake.plans import edits
from opslake.schema import MIRROR, STATUS_EDITS, WRITEBACK
from opslake.sources.lake import Lake


def upsert_writeback(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert each incident's latest edit into the writeback table, and return the table.

    Edits missing an incident or a status are saved to ``rejected_edits`` with a rejection reason.
    """
    lake = Lake.for_job(spark, source, target)
    batch = lake.seed.read(STATUS_EDITS)
    lake.save("rejected_edits", edits.rejected_edits(batch))
    lake.upsert(WRITEBACK, edits.writeback_rows(batch))
    return lake.read(WRITEBACK)


def agent_update_status(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert edits into the mirror table using the triage agent's rules, and return the table.

    Only edits with notes can insert a new incident. Edits without notes keep the existing notes.
    """
    lake = Lake.for_job(spark, source, target)
    lake.upsert(
        MIRROR,
        edits.build_agent_status_rows(lake.read(MIRROR), lake.seed.read(STATUS_EDITS)),
    )
    return lake.read(MIRROR)


def update_assigned_technicians(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply technician assignments from edits to existing mirror rows, without inserting rows.

    Returns the mirror table, with ``matched`` flagging the rows that an edit was applied to.
    """
    lake = Lake.for_job(spark, source, target)
    batch = lake.seed.read(STATUS_EDITS)
    lake.upsert(MIRROR, edits.build_reassigned_rows(lake.read(MIRROR), batch))
    technician_edits = batch.dropna(subset="technician_id")
    return flag_matches(lake.read(MIRROR), technician_edits, MIRROR.key, "matched")
