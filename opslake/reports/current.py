"""Current-state reports: conformed entities, overlays, assignments and the dispatch board."""

from __future__ import annotations

import logging
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake import semantic
from opslake.clock import AS_OF
from opslake.model import Model
from opslake.plans import board, conform, overlay
from opslake.runtime.scratch import materialize
from opslake.schema import (
    ACCOUNTS,
    INCIDENTS,
    MIRROR,
    ORDERS,
    TECHNICIANS,
    WRITEBACK,
    Entity,
)
from opslake.sources.lake import Lake
from opslake.sources.store import FALLBACK_STORE_FOLDER, Store

log = logging.getLogger(__name__)


def conform_accounts(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest conformed record for each account in the landing log."""
    return _read_conformed(spark, source, ACCOUNTS, as_of)


def conform_incidents(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest conformed record for each incident in the landing log."""
    return _read_conformed(spark, source, INCIDENTS, as_of)


def conform_orders(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest conformed record for each order in the landing log."""
    return _read_conformed(spark, source, ORDERS, as_of)


def conform_technicians(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest conformed record for each technician in the landing log."""
    return _read_conformed(spark, source, TECHNICIANS, as_of)


def ops_mirror(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the editable incident fields that a refresh would publish to the console."""
    return conform.ops_mirror(Model.open(spark, source, as_of).incidents)


def effective_incident_state(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each incident's status and notes as shown to operators, with the status source."""
    incidents = overlay.get_live_incidents(Model.open(spark, source, as_of))
    return incidents.select("incident_id", "status", "ops_notes", "status_source")


def ops_overlay_read(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    store: Store | None = None,
) -> DataFrame:
    """Overlay the store's mirror on incident status and notes using the console's lenient rules.

    Falls back to the lake's copy of the mirror if the store cannot be read; ``read_path`` records
    which was used. The store read is materialized eagerly, since a lazy read would fail too late
    to fall back. If ``store`` is omitted, the lake's fallback store, seeded from that copy, is used.
    """
    lake = Lake.open(spark, source)
    store = store or Lake(spark, lake.path(FALLBACK_STORE_FOLDER), seed=lake)
    try:
        edits, read_path = (
            materialize(store.read(MIRROR).select(*WRITEBACK.columns)),
            "store",
        )
    except (Py4JJavaError, PySparkException, OSError) as error:
        log.warning("Reading the mirror from the lake, as the store failed: %s", error)
        edits, read_path = lake.read(MIRROR), "lake_copy"
    overlaid_df = overlay.apply_lenient_overlay(
        Model.from_lake(lake, as_of).incidents, edits
    )
    return overlaid_df.withColumn("read_path", F.lit(read_path))


def active_assignments(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the technicians assigned to or proposed for each incident."""
    model = Model.open(spark, source, as_of)
    return board.active_assignments(model.bridge, model.technicians).drop("known")


def dispatch_board(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the dispatch board of incidents, accounts and technicians without persisting it."""
    lake = Lake.open(spark, source)
    return semantic.get_current_board(lake, Model.from_lake(lake, as_of))


def _read_conformed(
    spark: SparkSession, source: str, entity: Entity, as_of: datetime
) -> DataFrame:
    return conform.conform(Lake.open(spark, source).read(entity.log), entity, as_of)
