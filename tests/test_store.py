"""Operational store tests, using Spark's bundled Derby as an embedded in-memory database."""

import uuid
from datetime import datetime
from unittest import mock

import pytest

from opslake import Lake, jobs, reports
from opslake.schema import INCIDENTS, MIRROR
from opslake.sources.rows import rows_to_table
from opslake.sources.store import JdbcStore
from tests.small_carrier import overlay
from tests.support import assert_matches_sql, to_multiset


@pytest.fixture
def database(spark):
    return JdbcStore(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3
    )


@pytest.fixture(params=["database", "lake"])
def store(request, spark, target, database):
    return database if request.param == "database" else Lake(spark, target)


@pytest.fixture
def mirror(spark):
    return lambda **statuses: rows_to_table(
        spark, map(overlay, *zip(*statuses.items())), MIRROR
    )


def read_statuses(store) -> dict:
    return dict(store.read(MIRROR).select("incident_id", "status").collect())


def test_edge_case_values_round_trip(spark, store):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    notes = [None, "", "回線 📶 it's", "x" * 40_000, " padded "]
    rows = [
        overlay(f"O'{number}", "OPEN", ops_notes=note, updated_at=timestamp)
        for number, note in enumerate(notes)
    ]
    input_df = rows_to_table(spark, rows, MIRROR)
    assert not store.has(MIRROR)
    store.replace(MIRROR, input_df)
    stored_df = store.read(MIRROR)
    assert store.has(MIRROR) and stored_df.dtypes == input_df.dtypes
    assert to_multiset(stored_df) == to_multiset(input_df)


def test_changes_apply_by_key_and_upsert_is_idempotent(store, mirror):
    store.replace(MIRROR, mirror(old="OPEN"))
    store.replace(MIRROR, mirror(a="OPEN", b="OPEN"))
    store.insert(MIRROR, mirror(c="OPEN"))
    for _ in range(2):
        store.upsert(MIRROR, mirror(a="CLOSED", d="OPEN"), removed=mirror(b="OPEN"))
    assert read_statuses(store) == {"a": "CLOSED", "c": "OPEN", "d": "OPEN"}


def test_jdbc_read_is_partitioned_by_key_range(database, mirror):
    database.replace(MIRROR, mirror(**{f"k{number}": "OPEN" for number in range(9)}))
    partition_counts_df = (
        database.read(MIRROR)
        .selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
    )
    assert to_multiset(partition_counts_df) == to_multiset([(0, 3), (1, 3), (2, 3)])


def test_failed_replace_leaves_database_unchanged(spark, database, mirror):
    null_key_df = rows_to_table(
        spark, [overlay("b", "OPEN"), overlay(None, "OPEN")], MIRROR
    )
    with pytest.raises(Exception, match="SQL"):
        database.replace(MIRROR, null_key_df)
    assert not database.has(MIRROR)

    database.replace(MIRROR, mirror(a="OPEN"))
    with pytest.raises(Exception, match="SQL"):
        database.replace(MIRROR, null_key_df)
    assert read_statuses(database) == {"a": "OPEN"}


def test_replace_deduplicates_rows_staged_by_retried_task(database, mirror):
    mirror_df = mirror(a="OPEN", b="CLOSED")
    database.replace(MIRROR, mirror_df.union(mirror_df))
    assert to_multiset(database.read(MIRROR)) == to_multiset(mirror_df)


def test_backfill_does_not_overwrite_concurrent_console_write(database, mirror):
    database.replace(MIRROR, mirror(a="DISPATCHED"))
    database.insert(MIRROR, mirror(a="OPEN", b="OPEN"))
    assert read_statuses(database) == {"a": "DISPATCHED", "b": "OPEN"}


@pytest.mark.parametrize(
    "job",
    [
        jobs.replica_snapshot_sync,
        jobs.replica_change_sync,
        jobs.ops_store_backfill,
        jobs.store_edits_to_lake,
    ],
)
def test_sync_jobs_match_reference_sql_with_jdbc_store(spark, odd, database, job):
    assert_matches_sql(job(spark, odd, store=database), job.__name__, odd)


def test_snapshot_sync_does_not_read_incidents_from_store(spark, carrier, database):
    with mock.patch.object(database, "read", wraps=database.read) as read_spy:
        jobs.replica_snapshot_sync(spark, carrier, store=database)
    read_spy.assert_called_once_with(MIRROR)


def test_board_refresh_populates_incident_replica(spark, carrier, database):
    jobs.refresh_dispatch_board(spark, carrier, store=database)
    assert to_multiset(database.read(INCIDENTS.table)) == to_multiset(
        reports.conform_incidents(spark, carrier)
    )


def test_overlay_read_prefers_store_and_falls_back_to_lake(spark, odd, database):
    missing_table_df = reports.ops_overlay_read(spark, odd, store=database)
    unreachable_store_df = reports.ops_overlay_read(
        spark, odd, store=JdbcStore(spark, "jdbc:none:")
    )
    database.replace(MIRROR, Lake(spark, odd).read(MIRROR))
    store_df = reports.ops_overlay_read(spark, odd, store=database)
    assert_matches_sql(store_df, "ops_overlay_read", odd)
    for fallback_df in (missing_table_df, unreachable_store_df):
        assert {row.read_path for row in fallback_df.collect()} == {"lake_copy"}
        assert to_multiset(fallback_df.drop("read_path")) == to_multiset(
            store_df.drop("read_path")
        )
