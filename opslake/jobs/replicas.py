"""Jobs that sync the operational store with the lake and validate a migration."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.clock import AS_OF, REFRESH_INTERVAL
from opslake.model import Model
from opslake.operators.changes import build_change_feed, split_change_feed
from opslake.operators.joins import flag_matches, narrowed_for, union_all, anti_join
from opslake.plans import quality
from opslake.plans.conform import is_edited, ops_mirror
from opslake.plans.migration import reconcile
from opslake.publishing import drop_null_keys
from opslake.runtime.scratch import materialize, materialized
from opslake.runtime.threads import run_concurrently
from opslake.schema import (
    BATCH_AUTHORS,
    ENTITIES,
    EXPORT_FILES,
    INCIDENTS,
    MIRROR,
    STATUS_EDITS,
)
from opslake.sources import exports
from opslake.sources.lake import Lake
from opslake.sources.store import Store, get_store_or_fallback


def replica_snapshot_sync(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = AS_OF,
    store: Store | None = None,
) -> DataFrame:
    """Overwrite the store's incident replica and its mirror of editable fields; return the mirror.

    Operator edits in the store are lost. Use this for an initial load or a reset.
    """
    lake = Lake.for_job(spark, source, target)
    store = _ensure_store_mirror(store, lake)
    incidents = drop_null_keys(INCIDENTS.table, Model.from_lake(lake, as_of).incidents)
    with materialized(spark, incidents) as snapshot:
        store.replace(INCIDENTS.table, snapshot)
        store.replace(MIRROR, ops_mirror(snapshot))
    return store.read(MIRROR)


def replica_change_sync(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = AS_OF,
    store: Store | None = None,
) -> DataFrame:
    """Sync the store's mirror with the incidents by applying only inserts, updates and deletes.

    The change feed is saved as the table ``mirror_changes``. Returns every id with its change
    type and its current values in the store.
    """
    lake = Lake.for_job(spark, source, target)
    store = _ensure_store_mirror(store, lake)
    desired = drop_null_keys(MIRROR, ops_mirror(Model.from_lake(lake, as_of).incidents))
    existing = store.read(MIRROR).drop("updated_by")
    changes = lake.save(
        "mirror_changes",
        build_change_feed(existing, desired.drop("updated_by"), MIRROR.key),
    )
    upserts, deletes = split_change_feed(changes)
    store.upsert(MIRROR, ops_mirror(upserts), deletes)

    change_types = changes.filter(F.col("change_type") != "update_before").select(
        "incident_id", F.substring_index("change_type", "_", 1).alias("change_type")
    )
    result = change_types.join(
        store.read(MIRROR).drop("updated_by"), "incident_id", "full"
    )
    return result.fillna({"change_type": "none"})


def ops_store_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = AS_OF,
    store: Store | None = None,
) -> DataFrame:
    """Insert incidents missing from the store's mirror, leaving existing rows unchanged.

    Returns the full mirror; ``inserted`` flags the ids missing from the source's copy of it.
    """
    lake = Lake.for_job(spark, source, target)
    store = _ensure_store_mirror(store, lake)
    desired = drop_null_keys(MIRROR, ops_mirror(Model.from_lake(lake, as_of).incidents))
    store.insert(MIRROR, anti_join(desired, store.read(MIRROR), MIRROR.key))
    backfilled = flag_matches(
        store.read(MIRROR), lake.seed.read(MIRROR), MIRROR.key, "known"
    )
    return backfilled.select(*MIRROR.columns, (~F.col("known")).alias("inserted"))


def store_edits_to_lake(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = AS_OF,
    store: Store | None = None,
    batch_authors: Sequence[str] = BATCH_AUTHORS,
) -> DataFrame:
    """Upsert operator-edited rows from the store's mirror into the lake's mirror.

    A row counts as edited unless one of the ``batch_authors`` wrote it. It overwrites the entire
    lake row regardless of timestamp. A missing lake mirror is derived first, and no changes are
    written back to the store.

    Returns the lake's mirror. For edited rows, ``change_type`` is 'update' if the incident exists
    and 'insert' if it does not. For all other rows it is 'none'.
    """
    lake = Lake.for_job(spark, source, target)
    store = _ensure_store_mirror(store, lake)
    model = Model.from_lake(lake, as_of)
    if not lake.owns(MIRROR):
        lake.replace(MIRROR, drop_null_keys(MIRROR, ops_mirror(model.incidents)))
    edited = materialize(store.read(MIRROR).filter(is_edited(batch_authors)))
    existing = narrowed_for(edited, lake.read(MIRROR), MIRROR.key)
    with materialized(spark, edited.subtract(existing)) as upserts:
        if not upserts.isEmpty():
            lake.upsert(MIRROR, upserts)

    edited_ids = flag_matches(
        edited.select(*MIRROR.key), model.stored(INCIDENTS.table), MIRROR.key, "old"
    )
    change_types = edited_ids.selectExpr(
        *MIRROR.key, "if(old, 'update', 'insert') AS change_type"
    )
    mirror = drop_null_keys(MIRROR, lake.read(MIRROR))
    return mirror.join(change_types, "incident_id", "left").fillna(
        {"change_type": "none"}
    )


def migration_reconciliation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Reconcile the legacy platform's exports against the landing logs, record by record.

    The report lists mismatched fields and is saved as ``reconciliation_report``. Unreadable
    files are listed in the table ``unreadable_exports``.
    """
    lake = Lake.for_job(spark, source, target)
    files = lake.seed.read(EXPORT_FILES)
    report = union_all(
        reconcile(
            exports.parse_export_records(files, entity),
            lake.read(entity.log),
            entity,
            as_of,
        )
        for entity in ENTITIES
    )
    saved_report, _ = run_concurrently(
        spark,
        lambda: lake.save("reconciliation_report", report),
        lambda: lake.save("unreadable_exports", exports.find_unreadable_files(files)),
    )
    return saved_report


def cutover_validation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = AS_OF,
    allowance: timedelta = REFRESH_INTERVAL,
) -> DataFrame:
    """Run the four migration cutover checks and save the results as ``cutover_report``.

    They cover row counts, assignment keys, orders without an account, and edits that have not
    reached the lake within ``allowance``. A failed check does not stop the others.
    """
    lake = Lake.for_job(spark, source, target)
    model = Model.from_lake(lake, as_of)
    edits = lake.seed.read(STATUS_EDITS)
    return lake.save(
        "cutover_report", quality.build_cutover_report(model, edits, allowance)
    )


def _ensure_store_mirror(store: Store | None, lake: Lake) -> Store:
    """Return the store, seeding its mirror from the source's copy if it has none."""
    store = get_store_or_fallback(store, lake)
    if not store.has(MIRROR):
        store.replace(MIRROR, lake.seed.read(MIRROR))
    return store
