"""Incremental jobs that ingest a batch and refresh the board. Cost scales with batch size."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake import publishing, semantic
from opslake.clock import AS_OF, PREVIOUS_REFRESH
from opslake.functions.times import timestamp_literal
from opslake.model import Model
from opslake.operators.joins import lookup_join
from opslake.operators.keyed import align_to_schema
from opslake.operators.ordering import number_rows
from opslake.plans import metrics
from opslake.plans.conform import get_current_versions, ops_mirror
from opslake.runtime.scratch import materialize
from opslake.runtime.threads import map_concurrently, run_concurrently
from opslake.schema import (
    BATCH_SEQS,
    BRIDGE,
    ENTITIES,
    INCIDENTS,
    MIRROR,
    Entity,
    TableSpec,
)
from opslake.sources.lake import Lake
from opslake.sources.progress import FileProgress
from opslake.sources.store import Store, get_store_or_fallback


def append_batch(
    spark: SparkSession,
    source: str | Mapping[Entity, DataFrame],
    target: str,
    *,
    as_of: datetime = AS_OF,
    store: Store | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Append a batch of new versions to the target's landing logs and refresh the dispatch board.

    The batch is a directory with any of the four logs, or one DataFrame per entity. Versions with a
    null ``seq`` are numbered in input order, in a range that no feed uses. The tables first catch
    up on previously landed data, so the returned before/after KPIs reflect only this batch. Only
    changed rows are written, and edits in the mirrors are preserved.
    """
    lake, batch = Lake(spark, target), source
    if not isinstance(source, Mapping):
        source_lake = Lake.open(spark, source)
        batch = {
            entity: source_lake.read(entity.log)
            for entity in ENTITIES
            if source_lake.has(entity.log)
        }
    map_concurrently(spark, lake.create, [entity.log for entity in ENTITIES])

    def prepare_versions(entity: Entity) -> DataFrame | None:
        if entity not in batch:
            return None
        versions = align_to_schema(batch[entity], entity.log.types)
        versions = versions.withColumn(
            "landed_at", F.coalesce("landed_at", timestamp_literal(as_of))
        )
        return _assign_sequence_numbers(versions, lake.read(entity.log))

    return _publish_and_compare(
        lake, prepare_versions, F.lit(True), as_of, store, namespace
    )


def append_and_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    since: datetime = PREVIOUS_REFRESH,
    as_of: datetime = AS_OF,
    store: Store | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Ingest source rows landed at or after ``since`` into the target; see :func:`append_batch`.

    A new target is first seeded with the source's earlier rows and linked to its assignments.
    Records already in the target, or visible through a link to the source, are not appended again.
    """
    lake = Lake.for_job(spark, source, target)
    initialized_logs = initialize_logs(lake, since)

    def read_new_versions(entity: Entity) -> DataFrame | None:
        if entity.log in initialized_logs:
            return lake.seed.read_since(entity.log, since)
        if lake.follows_seed(entity.log):
            return None
        ingested_seqs = (
            lake.read_since(entity.log, since)
            .filter(F.col("file_id").isNull())
            .select("seq")
        )
        return lookup_join(
            lake.seed.read_since(entity.log, since),
            ingested_seqs.distinct(),
            ["seq"],
            "anti",
        )

    is_baseline = F.col("landed_at") < timestamp_literal(since)
    return _publish_and_compare(
        Lake(spark, lake.root), read_new_versions, is_baseline, as_of, store, namespace
    )


def initialize_logs(lake: Lake, since: datetime) -> list[TableSpec]:
    """Seed missing logs with rows before ``since``, link assignments, and return the new logs."""
    missing_logs = [entity.log for entity in ENTITIES if not lake.owns(entity.log)]
    map_concurrently(
        lake.spark,
        lambda log: lake.replace(log, lake.seed.read_before(log, since)),
        missing_logs,
    )
    publishing.link_source_tables(lake, [BRIDGE])
    return missing_logs


def _assign_sequence_numbers(versions: DataFrame, log_df: DataFrame) -> DataFrame:
    unnumbered = versions.filter(F.col("seq").isNull())
    if unnumbered.isEmpty():
        return versions
    prior_batch_rows = log_df.filter(
        F.col("seq").between(BATCH_SEQS[0], BATCH_SEQS[-1])
    )
    max_seq = prior_batch_rows.agg(F.max("seq")).first()[0] or BATCH_SEQS[0]
    indexed = materialize(unnumbered.withColumn("seq", F.monotonically_increasing_id()))
    numbered = number_rows(indexed, ["seq"]).withColumn(
        "seq", F.col("position") + max_seq
    )
    return versions.dropna(subset="seq").unionByName(numbered.drop("position"))


def _publish_and_compare(
    lake: Lake,
    get_batch: Callable[[Entity], DataFrame | None],
    is_baseline: Column,
    as_of: datetime,
    store: Store | None,
    namespace: str | None,
) -> DataFrame:
    """Publish baseline log rows, then the rest and the batch, and compare KPIs before and after."""
    spark, store = lake.spark, get_store_or_fallback(store, lake)
    ingestors = [
        _EntityIngestor(lake, store, entity, is_baseline, as_of) for entity in ENTITIES
    ]
    map_concurrently(spark, _EntityIngestor.catch_up, ingestors)
    kpis_before = metrics.executive_summary(Model.from_lake(lake, as_of))
    progress = map_concurrently(
        spark, lambda ingestor: ingestor.take(get_batch(ingestor.entity)), ingestors
    )
    run_concurrently(
        spark,
        *(
            ingestor.complete_replicas
            for ingestor in ingestors
            if ingestor.entity is INCIDENTS
        ),
        lambda: publishing.refresh_board(lake, as_of, namespace),
        lambda: semantic.advance_clock(lake, as_of),
    )
    map_concurrently(spark, FileProgress.save, progress)
    return metrics.compare_kpis(
        kpis_before, metrics.executive_summary(Model.from_lake(lake, as_of))
    )


@dataclass
class _EntityIngestor:
    """Propagates one entity's log to its published table and, for incidents, to the replicas.

    The table is rebuilt only when it is unknown which log files have been processed. In that case,
    ``rebuilt`` tracks the files included in the rebuild.
    """

    lake: Lake
    store: Store
    entity: Entity
    earlier: Column
    as_of: datetime
    rebuilt: FileProgress | None = None

    def catch_up(self) -> None:
        """Publish the log rows that match the ``earlier`` predicate."""
        lake = self.lake
        entity = self.entity
        progress = self._progress()
        if not progress.can_resume:
            versions = lake.read(entity.log).filter(self.earlier)
            current_versions = get_current_versions(versions, entity, self.as_of)
            self._mirror(lake.replace(entity.published, current_versions))
            self.rebuilt = progress
        elif progress.has_news(entity.log):
            self._merge(progress.news(entity.log).filter(self.earlier))

    def take(self, batch: DataFrame | None) -> FileProgress:
        """Append ``batch`` to the log, and publish it with the rows deferred by ``catch_up``."""
        log = self.entity.log
        deferred_rows = self.lake.read(log).filter(~self.earlier)
        if batch is not None and not batch.isEmpty():
            self.lake.append(log, batch)
        progress = self._progress()
        if self.rebuilt:
            self._merge(
                progress.after(self.rebuilt).news(log).unionByName(deferred_rows)
            )
        elif progress.has_news(log):
            self._merge(progress.news(log))
        return progress

    def complete_replicas(self) -> None:
        """Fully sync replicas after a rebuild or when missing, as incremental sync is not enough."""

        def sync_if_needed(spec: TableSpec) -> None:
            if self.rebuilt or not self.store.has(spec):
                publishing.sync_replica(self.store, spec, self.lake.read(spec))

        map_concurrently(self.lake.spark, sync_if_needed, [INCIDENTS.table, MIRROR])

    def _progress(self) -> FileProgress:
        return FileProgress(self.lake, self.entity.published, [self.entity.log])

    def _merge(self, versions: DataFrame) -> None:
        with publishing.merge_versions(
            self.lake, self.entity, versions, self.as_of
        ) as changed_rows:
            if changed_rows is not None and self.entity is INCIDENTS:
                self._mirror(changed_rows)
                if not self.rebuilt:
                    publishing.send_incidents(self.lake, self.store, changed_rows)

    def _mirror(self, changed_rows: DataFrame) -> None:
        if self.entity is not INCIDENTS:
            return
        if self.lake.owns(MIRROR):
            publishing.update_mirrors(self.lake, self.store, changed_rows)
        else:
            self.lake.replace(MIRROR, ops_mirror(self.lake.read(INCIDENTS.table)))
