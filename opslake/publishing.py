"""Idempotent steps shared by refresh jobs and streams."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions.times import timestamp_literal
from opslake.model import Model
from opslake.operators.changes import build_change_feed, split_change_feed
from opslake.operators.joins import join_on, narrowed_for, anti_join
from opslake.operators.keyed import drop_stale
from opslake.plans import board, quality
from opslake.plans.conform import get_current_versions, is_edited, ops_mirror
from opslake.runtime.scratch import materialized
from opslake.runtime.threads import map_concurrently, run_concurrently
from opslake.schema import (
    ACCOUNTS,
    BATCH_AUTHOR,
    BOARD,
    BRIDGE,
    ENTITIES,
    INCIDENTS,
    MIRROR,
    STAGED_MIRROR,
    TECHNICIANS,
    VERSION_ORDER,
    Entity,
    TableSpec,
)
from opslake.sources.catalog import publish_view
from opslake.sources.lake import Lake
from opslake.sources.progress import FileProgress
from opslake.sources.store import Store

log = logging.getLogger(__name__)

_BOARD_INPUTS = (INCIDENTS.table, ACCOUNTS.table, TECHNICIANS.table, BRIDGE, MIRROR)


def get_landing_lake(lake: Lake, entity: Entity) -> Lake:
    """Return the lake to read an entity's log from.

    This is the target if it has no source or its log is linked to the source's, so that rows
    appended to the target are included. Otherwise it is the source.
    """
    return lake if lake.seed is None or lake.follows_seed(entity.log) else lake.seed


def link_source_tables(lake: Lake, specs: Iterable[TableSpec]) -> None:
    """Link tables to the source lake, and warn about any that no longer receive source updates."""
    for spec in specs:
        lake.create(spec)
        if lake.seed.has(spec) and not lake.follows_seed(spec):
            log.warning(
                "%s has its own %s and ignores that of the source", lake.root, spec.name
            )


@contextmanager
def taking_in_logs(lake: Lake, entities: Iterable[Entity]) -> Iterator[None]:
    """Checkpoint log progress after a successful refresh, so later appends resume from it.

    The wrapped block must refresh ``entities`` and all of their copies.
    """

    def init_progress(entity: Entity) -> FileProgress:
        if lake.seed.has(entity.log):
            lake.create(entity.log)
        return FileProgress(
            lake, entity.published, [entity.log], get_landing_lake(lake, entity)
        )

    progress = map_concurrently(lake.spark, init_progress, entities)
    yield
    map_concurrently(lake.spark, FileProgress.save, progress)


def build_layers(lake: Lake, as_of: datetime) -> DataFrame:
    """Rebuild the raw, staged and published tables from the logs; return the stored rule report.

    Nothing is published until everything is staged, so a log that cannot be read leaves readers
    with the last successful refresh of all tables.
    """

    def stage_entity(entity: Entity) -> DataFrame:
        versions = get_landing_lake(lake, entity).read(entity.log)
        raw = lake.replace(
            entity.ingested,
            versions.withColumn("ingested_at", timestamp_literal(as_of)),
        )
        return lake.replace(entity.staged, get_current_versions(raw, entity, as_of))

    specs = [entity.published for entity in ENTITIES]
    staged = dict(zip(specs, map_concurrently(lake.spark, stage_entity, ENTITIES)))
    staged[MIRROR] = lake.replace(
        STAGED_MIRROR, ops_mirror(staged[INCIDENTS.published])
    )
    map_concurrently(lake.spark, lambda spec: lake.replace(spec, staged[spec]), staged)
    return lake.save(
        "rule_report", quality.expectations_report(Model.from_lake(lake, as_of))
    )


def publish_entities(lake: Lake, entities: Iterable[Entity], as_of: datetime) -> None:
    """Rebuild published tables directly from their logs, skipping the raw and staged layers."""

    def publish_entity(entity: Entity) -> None:
        versions = get_landing_lake(lake, entity).read(entity.log)
        lake.replace(entity.published, get_current_versions(versions, entity, as_of))

    map_concurrently(lake.spark, publish_entity, entities)


@contextmanager
def merge_versions(
    lake: Lake, entity: Entity, versions: DataFrame, as_of: datetime
) -> Iterator[DataFrame | None]:
    """Upsert landed ``versions`` into the published table and yield the written rows.

    Yields None if an existing table is unchanged. The rows are only valid inside the context.
    """
    latest = get_current_versions(versions, entity, as_of)
    if not lake.has(entity.published):
        yield lake.replace(entity.published, latest)
        return
    updates = drop_stale(
        latest, lake.read(entity.published), entity.table.key, VERSION_ORDER
    )
    with materialized(lake.spark, updates) as changed:
        if changed.isEmpty():
            yield None
        else:
            lake.upsert(entity.published, changed)
            yield changed


def update_mirrors(lake: Lake, store: Store, incidents: DataFrame) -> None:
    """Sync the batch-derived mirror rows in the lake and the store with ``incidents``.

    Stale rows would mask the feed's newer status. Edited rows are left unchanged. No rows are
    inserted into a mirror supplied by another system, since they would mask that system's rows.
    """

    def upsert_mirror(target: Store, expected: DataFrame, allow_inserts: bool) -> None:
        row = F.struct(*MIRROR.columns)
        stored = narrowed_for(
            expected, target.read(MIRROR), MIRROR.key, match_nulls=True
        )
        stored = stored.select(*MIRROR.key, row.alias("stored"))
        is_stale = (F.col("stored.updated_by") == BATCH_AUTHOR) & (
            row != F.col("stored")
        )
        joined = join_on(expected, stored, MIRROR.key, "left", match_nulls=True)
        upserts = joined.filter(
            is_stale | (F.col("stored").isNull() & allow_inserts)
        ).drop("stored")
        with materialized(lake.spark, upserts) as changes:
            if not changes.isEmpty():
                target.upsert(MIRROR, changes)

    expected, tasks = ops_mirror(incidents), []
    if layout := lake.layout(MIRROR):
        is_lake_owned = any(folder.endswith("-full") for folder in layout.plain)
        tasks.append(lambda: upsert_mirror(lake, expected, is_lake_owned))
    if store.has(MIRROR):
        tasks.append(
            lambda: upsert_mirror(store, drop_null_keys(MIRROR, expected), True)
        )
    run_concurrently(lake.spark, *tasks)


def rebuild_board(lake: Lake, as_of: datetime, namespace: str | None = None) -> None:
    """Rebuild the full dispatch board, then republish its view."""
    progress = FileProgress(lake, BOARD, _BOARD_INPUTS)
    lake.replace(BOARD, board.dispatch_board(Model.from_lake(lake, as_of)))
    publish_view(lake, BOARD, namespace)
    progress.save()


def refresh_board(lake: Lake, as_of: datetime, namespace: str | None = None) -> None:
    """Recompute the board rows affected by input changes, or all rows if an input was replaced."""
    progress = FileProgress(lake, BOARD, _BOARD_INPUTS)
    if not progress.can_resume:
        rebuild_board(lake, as_of, namespace)
    elif any(map(progress.has_news, _BOARD_INPUTS)):
        model = Model.from_lake(lake, as_of)
        changes = Model(progress.news, as_of)
        with materialized(
            lake.spark, board.get_affected_incident_ids(model, changes)
        ) as affected_ids:
            with board.inputs_for(model, affected_ids) as affected_inputs:
                patch_board(
                    lake, board.dispatch_board(affected_inputs), affected_ids, namespace
                )
        progress.save()


def patch_board(
    lake: Lake, df: DataFrame, incident_ids: DataFrame, namespace: str | None = None
) -> None:
    """Replace the board rows for ``incident_ids`` with ``df``, then republish the view."""
    lake.upsert(BOARD, df, removed=incident_ids)
    publish_view(lake, BOARD, namespace)


def drop_null_keys(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Drop rows with a null key, which a keyed replica cannot hold; select the table's columns."""
    return df.dropna(subset=list(spec.key)).select(*spec.columns)


def sync_replica(store: Store, spec: TableSpec, df: DataFrame) -> None:
    """Sync a replica with ``df``, writing only the differences and preserving operator edits."""
    df = drop_null_keys(spec, df)
    if not store.has(spec):
        store.replace(spec, df)
        return
    with materialized(
        df.sparkSession, build_change_feed(store.read(spec), df, spec.key)
    ) as changes:
        if spec is MIRROR:
            preimages = changes.filter(
                F.col("change_type").isin("update_before", "delete")
            )
            changes = anti_join(changes, preimages.filter(is_edited()), spec.key)
        if not changes.isEmpty():
            store.upsert(spec, *split_change_feed(changes))


def send_incidents(lake: Lake, store: Store, changed: DataFrame) -> None:
    """Upsert ``changed`` into the store's incident replica, or run a full load if it is missing."""
    if store.has(INCIDENTS.table):
        store.upsert(INCIDENTS.table, drop_null_keys(INCIDENTS.table, changed))
    else:
        sync_replica(store, INCIDENTS.table, lake.read(INCIDENTS.table))
