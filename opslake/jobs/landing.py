"""Jobs that write to the landing logs or derive change feeds from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.clock import AS_OF, PREVIOUS_REFRESH
from opslake.functions.codes import is_open
from opslake.functions.times import timestamp_literal
from opslake.model import Model
from opslake.operators.changes import build_change_feed
from opslake.operators.joins import lookup_join
from opslake.operators.keyed import merge_snapshot
from opslake.plans.conform import conform, get_current_versions
from opslake.plans.edits import expand_status_changes
from opslake.runtime.scratch import materialize
from opslake.runtime.threads import map_concurrently
from opslake.schema import (
    EDIT_SEQS,
    ENTITIES,
    INCIDENTS,
    LONG,
    ORDERS,
    STATUS_EDITS,
    VERSION_ORDER,
    Entity,
)
from opslake.sources.lake import Lake

# Versions created from status edits carry their edit_id, which is the idempotency key for retries.
_LOG_WITH_EDITS = INCIDENTS.log.plus(edit_id=LONG)


def snapshot_merge_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    since: datetime = PREVIOUS_REFRESH,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compact each landing log to one row per ID so that refreshes do not reread history.

    The cleaned snapshot at ``since`` is merged with the raw versions that landed later. Delivered
    files are never hidden from readers, so the target cannot be a feed's landing directory.
    Returns the exported orders, with ``from_update`` flagging rows taken from a later version.
    """
    lake = Lake.for_job(spark, source, target)

    def compact_log(entity: Entity) -> None:
        snapshot = get_current_versions(
            lake.seed.read_before(entity.log, since), entity, as_of
        )
        updates = lake.seed.read_since(entity.log, since)
        lake.replace(
            entity.log,
            merge_snapshot(snapshot, updates, entity.table.key, VERSION_ORDER),
        )

    map_concurrently(spark, compact_log, ENTITIES)
    from_update = (F.col("landed_at") >= timestamp_literal(since)).alias("from_update")
    return lake.read(ORDERS.log).select(*ORDERS.table.columns, from_update)


def feed_status_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Append status edits for undispatched incidents to the landing log as full row versions.

    Each version's ``seq`` is derived from its edit ID, in a range that no feed uses. Edits already
    in the log are skipped. Returns the log versions that correspond to the edits.
    """
    lake = Lake.for_job(spark, source, target)
    edits = lake.seed.read(STATUS_EDITS)
    log_df = lake.read(_LOG_WITH_EDITS)
    versions = expand_status_changes(Model.from_lake(lake, as_of), edits)
    new_versions = materialize(
        versions.join(log_df.filter("edit_id IS NOT NULL"), "edit_id", "left_anti")
    )
    if not new_versions.isEmpty():
        metadata_columns = {
            "landed_at": timestamp_literal(as_of),
            "seq": F.col("edit_id") + EDIT_SEQS[0],
        }
        lake.append(_LOG_WITH_EDITS, new_versions.withColumns(metadata_columns))
    logged_versions = lake.read(_LOG_WITH_EDITS).join(
        edits.select("edit_id").distinct(), "edit_id"
    )
    return logged_versions.select("edit_id", *INCIDENTS.table.columns)


def incident_change_feed(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    since: datetime = PREVIOUS_REFRESH,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Save a change feed of open incidents, starting at ``since``, for downstream replicas.

    Only incidents with a newly landed version can have changed, so only those are compared.
    """
    lake = Lake.for_job(spark, source, target)
    key = INCIDENTS.table.key
    updates = lake.seed.read_since(INCIDENTS.log, since)
    updated_ids = materialize(updates.select(*key).dropna().distinct())
    history = lookup_join(
        lake.seed.read_before(INCIDENTS.log, since), updated_ids, key, "left_semi"
    )
    snapshot = materialize(get_current_versions(history, INCIDENTS, as_of))
    open_before = snapshot.filter(is_open())
    open_after = (
        conform(snapshot.unionByName(updates), INCIDENTS, as_of)
        .dropna(subset=key)
        .filter(is_open())
    )
    return lake.save(
        "open_incident_changes", build_change_feed(open_before, open_after, key)
    )
