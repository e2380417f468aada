"""Jobs that refresh the published tables, the replicas and the dispatch board."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from opslake import publishing, semantic
from opslake.clock import AS_OF, PREVIOUS_REFRESH
from opslake.model import Model
from opslake.operators.changes import diff_row_counts
from opslake.operators.joins import lookup_join
from opslake.plans import board, metrics
from opslake.runtime.scratch import materialize
from opslake.runtime.threads import map_concurrently, run_concurrently
from opslake.schema import (
    ACCOUNTS,
    AUDIT,
    BOARD,
    BRIDGE,
    ENTITIES,
    INCIDENTS,
    MIRROR,
    TECHNICIANS,
    WRITEBACK,
    Entity,
)
from opslake.sources.catalog import publish_view
from opslake.sources.lake import Lake
from opslake.sources.store import Store, get_store_or_fallback

_BOARD_ENTITIES = (ACCOUNTS, INCIDENTS, TECHNICIANS)


def medallion_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the raw, staged and published tables from the four landing logs.

    The incident mirror is also rebuilt. Rows that violate a data quality rule are still
    published; the counts per rule are saved as ``rule_report`` and returned.
    """
    lake = Lake.for_job(spark, source, target)
    report = publishing.build_layers(lake, as_of)
    semantic.advance_clock(lake, as_of)
    return report


def refresh_lake(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = AS_OF,
    store: Store | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Fully refresh all table layers, then both replicas, the board and the metric views.

    The target is linked to the source's logs, bridge, writeback and audit log, so it exposes the
    whole model and picks up data that lands later. Operator edits in the store are preserved.
    Returns one row with the summary metrics and the size of the board.
    """
    lake = Lake.for_job(spark, source, target)
    store = get_store_or_fallback(store, lake)
    publishing.link_source_tables(lake, [BRIDGE, WRITEBACK, AUDIT])
    with publishing.taking_in_logs(lake, ENTITIES):
        publishing.build_layers(lake, as_of)
        run_concurrently(
            spark,
            lambda: publishing.sync_replica(
                store, INCIDENTS.table, lake.read(INCIDENTS.table)
            ),
            lambda: publishing.sync_replica(store, MIRROR, lake.read(MIRROR)),
            lambda: publishing.rebuild_board(lake, as_of, namespace),
            lambda: semantic.publish_metrics(lake, as_of, namespace),
        )
    return metrics.executive_summary(Model.from_lake(lake, as_of), lake.read(BOARD))


def refresh_dispatch_board(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = AS_OF,
    store: Store | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Refresh the dispatch board, its three source entities and the store's replicas.

    Unlike :func:`refresh_lake`, this preserves operator edits in the mirror. SQL users query the
    board as ``dispatch_board`` and see the previous version until the new one is complete.
    """
    lake = Lake.for_job(spark, source, target)
    store = get_store_or_fallback(store, lake)
    publishing.link_source_tables(lake, [BRIDGE])
    with publishing.taking_in_logs(lake, _BOARD_ENTITIES):
        publishing.publish_entities(lake, _BOARD_ENTITIES, as_of)
        incidents = lake.read(INCIDENTS.table)
        publishing.update_mirrors(lake, store, incidents)
        run_concurrently(
            spark,
            lambda: publishing.sync_replica(store, INCIDENTS.table, incidents),
            lambda: publishing.rebuild_board(lake, as_of, namespace),
            lambda: semantic.advance_clock(lake, as_of),
        )
    return lake.read(BOARD)


def incremental_board_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    since: datetime = PREVIOUS_REFRESH,
    as_of: datetime = AS_OF,
    store: Store | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Recompute only the board rows that may be affected by changes at or after ``since``.

    The stored board must be no older than ``since``; a missing board is first built from the data
    before ``since``. If the target has published tables, changes are first merged into those, the
    derived mirror and the store. Change detection uses row timestamps, so backdated changes in the
    bridge or the mirror are not picked up until the next full refresh.

    Returns each board row whose occurrence count changed, with the delta in ``copies_change``.
    """
    lake = Lake.for_job(spark, source, target)
    store = get_store_or_fallback(store, lake)
    lake_by_log = {
        entity.log: publishing.get_landing_lake(lake, entity)
        for entity in _BOARD_ENTITIES
    }

    def merge_entity(entity: Entity) -> None:
        versions = lake_by_log[entity.log].read_since(entity.log, since)
        with publishing.merge_versions(lake, entity, versions, as_of) as changed_rows:
            if entity is INCIDENTS and changed_rows is not None:
                publishing.update_mirrors(lake, store, changed_rows)
                publishing.send_incidents(lake, store, changed_rows)

    if not lake.has(BOARD):
        baseline = Model.from_logs(
            lambda spec: lake_by_log.get(spec, lake).read_before(spec, since), as_of
        )
        lake.replace(BOARD, board.dispatch_board(baseline))
    map_concurrently(
        spark,
        merge_entity,
        [entity for entity in _BOARD_ENTITIES if lake.owns(entity.published)],
    )
    semantic.advance_clock(lake, as_of)

    model = Model.from_logs(lambda spec: lake_by_log.get(spec, lake).read(spec), as_of)
    changes = Model.from_logs(
        lambda spec: lake_by_log.get(spec, lake).read_since(spec, since), as_of
    )
    affected_ids = materialize(board.get_affected_incident_ids(model, changes))
    old_rows = lookup_join(
        lake.read(BOARD), affected_ids, BOARD.key, "left_semi", match_nulls=True
    )
    with board.inputs_for(model, affected_ids) as affected_model:
        new_rows = materialize(board.dispatch_board(affected_model))
    if not affected_ids.isEmpty():
        lake.upsert(BOARD, new_rows, removed=affected_ids)
    publish_view(lake, BOARD, namespace)
    return diff_row_counts(old_rows, new_rows)
