"""Streams that incrementally update the lake's tables as files arrive."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from opslake import publishing, semantic
from opslake.clock import AS_OF
from opslake.model import Model
from opslake.plans import board, edits
from opslake.runtime.threads import run_concurrently
from opslake.schema import (
    ACCOUNTS,
    BOARD,
    INCIDENTS,
    ORDERS,
    STATUS_EDITS,
    TECHNICIANS,
    WRITEBACK,
    TableSpec,
)
from opslake.sources.lake import Lake
from opslake.sources.rows import empty_table
from opslake.sources.store import Store, get_store_or_fallback
from opslake.streaming.headlines import HEADLINE_FIGURES, HeadlineSnapshot
from opslake.streaming.runner import AVAILABLE_NOW, Pace, Stream

STREAMED_INCIDENTS = TableSpec("streamed_service_incidents", INCIDENTS.ingested.types)


def stream_landing_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each landed incident file to the raw table exactly once, with its ingestion time.

    Returns all rows ingested so far, without the ingestion metadata columns.
    """
    lake = Lake.for_job(spark, source, target)
    now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    output_path = lake.path(f"{STREAMED_INCIDENTS.name}.parquet")

    def build_writer(df: DataFrame) -> DataStreamWriter:
        timestamped_df = df.withColumn("ingested_at", now)
        return timestamped_df.writeStream.format("parquet").option("path", output_path)

    Stream(lake, INCIDENTS.log, "landing_ingest", pace).run(build_writer)
    return lake.read(STREAMED_INCIDENTS).drop("file_id", "ingested_at")


def stream_current_incidents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = AS_OF,
    pace: Pace = AVAILABLE_NOW,
    store: Store | None = None,
) -> DataFrame:
    """Upsert each incident's latest version into the published table, regardless of arrival order.

    Mirror rows derived by a refresh are also updated, in both the lake and the store. In a
    long-running stream, ``as_of`` advances by the elapsed time.
    """
    lake = Lake.for_job(spark, source, target)
    store = get_store_or_fallback(store, lake)

    def process_batch(versions_df: DataFrame, now: datetime) -> None:
        with publishing.merge_versions(lake, INCIDENTS, versions_df, now) as changed_df:
            if changed_df is not None:
                publishing.update_mirrors(lake, store, changed_df)

    _for_each_incident_batch(lake, "current_incidents", as_of, pace, process_batch)
    return lake.read(INCIDENTS.table)


def stream_kpi_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = AS_OF,
    pace: Pace = AVAILABLE_NOW,
    store: Store | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Propagate each batch of incident versions to the replica, the board and the headline KPIs.

    Only changed incidents are written, and the KPIs are updated incrementally from those rows.
    Accounts, orders and technicians are read as last published, and are published first if they
    are missing. Returns the ``headline_figures`` table.
    """
    lake = Lake.for_job(spark, source, target)
    store = get_store_or_fallback(store, lake)
    missing_entities = [
        entity
        for entity in (ACCOUNTS, ORDERS, TECHNICIANS)
        if not lake.has(entity.table)
    ]
    publishing.publish_entities(lake, missing_entities, as_of)

    def update_board(changed_df: DataFrame) -> None:
        if not lake.has(BOARD):
            publishing.rebuild_board(lake, as_of, namespace)
            return
        model = Model.from_lake(lake, as_of)
        incident_ids = changed_df.select("incident_id")
        with board.inputs_for(
            model.with_tables({INCIDENTS.table: changed_df}), incident_ids
        ) as inputs:
            publishing.patch_board(
                lake, board.dispatch_board(inputs), incident_ids, namespace
            )

    def propagate_changes(changed_df: DataFrame, snapshot: HeadlineSnapshot) -> None:
        sync_replica = partial(publishing.send_incidents, lake, store, changed_df)
        run_concurrently(spark, sync_replica, partial(update_board, changed_df))
        snapshot.publish(changed_df.select("incident_id"))

    def process_batch(versions_df: DataFrame, now: datetime) -> None:
        snapshot = HeadlineSnapshot(lake)
        with publishing.merge_versions(lake, INCIDENTS, versions_df, now) as changed_df:
            if changed_df is not None:
                publishing.update_mirrors(lake, store, changed_df)
                propagate_changes(changed_df, snapshot)
            elif not snapshot.current:
                propagate_changes(empty_df, snapshot)

    empty_df = empty_table(spark, INCIDENTS.table)
    _for_each_incident_batch(lake, "kpi_refresh", as_of, pace, process_batch)
    if not lake.has(HEADLINE_FIGURES):
        propagate_changes(empty_df, HeadlineSnapshot(lake))
    return lake.read(HEADLINE_FIGURES)


def stream_writeback_sync(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each incident's latest edit into the writeback table, regardless of arrival order."""
    lake = Lake.for_job(spark, source, target)
    stream = Stream(lake, STATUS_EDITS, "writeback_sync", pace)
    stream.run_updates(edits.writeback_rows, partial(lake.upsert, WRITEBACK))
    return lake.read(WRITEBACK)


def _for_each_incident_batch(
    lake: Lake,
    name: str,
    as_of: datetime,
    pace: Pace,
    merge_batch: Callable[[DataFrame, datetime], None],
) -> None:
    """Call ``merge_batch`` on each micro-batch of incident versions.

    The published table serves as the state: a batch is compared only with its version columns.
    """
    start_time = time.monotonic()

    def process_batch(versions_df: DataFrame, _batch_id: int) -> None:
        now = (
            as_of + timedelta(seconds=time.monotonic() - start_time)
            if pace.every
            else as_of
        )
        merge_batch(versions_df, now)
        semantic.advance_clock(lake, now)

    stream = Stream(lake, INCIDENTS.log, name, pace)
    stream.run(lambda df: df.writeStream.foreachBatch(process_batch))
    lake.create(INCIDENTS.published)
