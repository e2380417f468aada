"""Test that streams match batch results regardless of micro-batch boundaries or interruptions."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from opslake import Lake, jobs, streaming
from opslake.operators.copies import distinct_rows
from opslake.plans import metrics
from opslake.schema import BOARD, INCIDENTS, STATUS_EDITS, WRITEBACK
from opslake.sources import lake as lake_module
from opslake.sources.rows import rows_to_table
from opslake.streaming.runner import Pace, read_stream
from tests import odd_tables, small_carrier
from tests.small_carrier import NOON, at, make_edit, incident
from tests.support import assert_matches_sql, to_multiset, stopped_at

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# Maps each stream to the table whose write triggers a simulated failure.
INTERRUPTION_POINTS = {
    streaming.stream_landing_ingest: None,
    streaming.stream_current_incidents: INCIDENTS.table.name,
    streaming.stream_writeback_sync: WRITEBACK.name,
    streaming.stream_rule_monitor: "daily_rule_counts",
    streaming.stream_hourly_intake: "hourly_intake",
    streaming.stream_alarm_bursts: "alarm_bursts",
}


def make_deliveries() -> list[dict]:
    """Return the edge-case tables, splitting both streamed tables into three unordered batches."""
    tables = odd_tables.tables()
    batches = [
        {spec: tables[spec][offset::3] for spec in (INCIDENTS.log, STATUS_EDITS)}
        for offset in range(3)
    ]
    return [tables | batches[0], *batches[1:]]


def run_with_interruption(stream, failing_table, spark, deliver, target) -> str:
    first_batch, *remaining_batches = make_deliveries()
    source = deliver(first_batch)
    assert_matches_sql(stream(spark, source, target), stream.__name__, source)
    for batch in remaining_batches:
        deliver(batch)
    if failing_table:
        with stopped_at(failing_table):
            stream(spark, source, target, pace=ONE_FILE_PER_BATCH)
    for _ in range(2):
        result_df = stream(spark, source, target, pace=ONE_FILE_PER_BATCH)
        assert_matches_sql(result_df, stream.__name__, source)
    return source


def test_stream_resumes_after_full_refresh(spark, deliver, target):
    source = deliver(small_carrier.tables())
    assert jobs.refresh_lake(spark, source, target).collect() == [(5, 2, 3, 5, 5)]
    deliver({INCIDENTS.log: [incident("INC-9001", status="CLOSED", updated_at=NOON)]})
    assert streaming.stream_kpi_refresh(spark, source, target).collect() == [
        (4, 1, 3, 5, 5)
    ]


def test_stream_uses_rocksdb_state_store_without_changing_session_conf(
    spark, carrier, target
):
    original_conf = spark.conf.getAll
    streaming.stream_rule_monitor(spark, carrier, target)
    (offset_file,) = Path(target).glob("_checkpoints/*/offsets/0")
    assert "RocksDBStateStoreProvider" in offset_file.read_text()
    assert spark.conf.getAll == original_conf


def test_rows_are_deduplicated_before_reaching_state_store(spark, deliver, target):
    source = deliver({INCIDENTS.log: [incident("flapping")] * 5000 + [incident(None)]})
    ids_df = read_stream(Lake(spark, source), INCIDENTS.log, ONE_FILE_PER_BATCH).select(
        "incident_id"
    )
    writer = (
        distinct_rows(ids_df)
        .writeStream.format("noop")
        .option("checkpointLocation", target)
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.numRowsTotal == 2
    assert state_operator.customMetrics["numDroppedDuplicateRows"] == 0


def test_late_arriving_alarm_merges_two_bursts(spark, deliver, target):
    def ingest_and_get_burst_sizes(*event_times: str) -> list:
        alarms = [
            incident(event_time, opened_at=at(f"06-05 {event_time}"))
            for event_time in event_times
        ]
        bursts_df = streaming.stream_alarm_bursts(
            spark, deliver({INCIDENTS.log: alarms}), target
        )
        return [row.alarms for row in bursts_df.orderBy("first_opened_at").collect()]

    assert ingest_and_get_burst_sizes("01:30", "03:30", "04:30:00.000001") == [1, 1, 1]
    assert ingest_and_get_burst_sizes("02:30", "01:30") == [3, 1]


def test_old_files_and_appended_versions_are_ingested(spark, deliver, target):
    source = deliver(
        {INCIDENTS.log: [incident("A")], STATUS_EDITS: [make_edit(1, "A", "CLOSED")]}
    )
    streaming.stream_landing_ingest(spark, source, target)
    deliver({INCIDENTS.log: [incident("B")]})
    one_year_ago = time.time() - 365 * 86400
    os.utime(
        Path(source, f"{INCIDENTS.log.name}.parquet", "part-001.parquet"),
        (one_year_ago,) * 2,
    )
    jobs.feed_status_changes(spark, source, source)
    ingested_df = streaming.stream_landing_ingest(spark, source, target)
    assert to_multiset(ingested_df["incident_id", "status"]) == to_multiset(
        [("A", "OPEN"), ("B", "OPEN"), ("A", "CLOSED")]
    )


def test_streams_skip_superseded_and_uncommitted_directories(
    spark, odd, tmp_path, target
):
    landing = Lake(spark, str(tmp_path / "landing"))
    for _ in range(2):
        jobs.bootstrap_landing(spark, odd, landing.root)
    (committed_dir,) = Path(landing.path(INCIDENTS.log.name)).glob("*2-full")
    ignore_success_marker = shutil.ignore_patterns("*_SUCCESS*")
    shutil.copytree(
        committed_dir,
        committed_dir.with_name("00000003-append"),
        ignore=ignore_success_marker,
    )

    versions_df = landing.read(INCIDENTS.log).drop("file_id")
    assert to_multiset(
        streaming.stream_landing_ingest(spark, landing.root, target)
    ) == to_multiset(versions_df)
    counts = streaming.stream_rule_monitor(spark, landing.root, target).collect()
    assert sum(row.versions for row in counts) == versions_df.count()

    jobs.bootstrap_landing(spark, odd, landing.root)
    with pytest.raises(ValueError, match="was replaced"):
        streaming.stream_landing_ingest(spark, landing.root, target)


def test_stream_reads_linked_log(spark, deliver, tmp_path, target):
    source = deliver(
        {INCIDENTS.log: [incident("A")], STATUS_EDITS: [make_edit(1, "A", "CLOSED")]}
    )
    linked_lake = Lake.for_job(spark, source, str(tmp_path / "linked"))
    linked_lake.create(INCIDENTS.log)
    assert streaming.stream_landing_ingest(spark, linked_lake.root, target).count() == 1
    jobs.feed_status_changes(spark, source, linked_lake.root)
    ingested_df = streaming.stream_landing_ingest(spark, linked_lake.root, target)
    assert to_multiset(ingested_df.select("status")) == to_multiset(
        [("OPEN",), ("CLOSED",)]
    )


def test_micro_batches_update_tables_and_kpis_incrementally(
    spark, deliver, target, monkeypatch
):
    monkeypatch.setattr(lake_module, "MAX_PATCHES", 2)
    source = deliver(small_carrier.tables())
    lake = Lake(spark, target)
    streaming.stream_kpi_refresh(spark, source, target)
    stale = incident("INC-9005", status="CLOSED", updated_at=at("01-01 00:00"))
    closed = incident("INC-9001", status="CLOSED", updated_at=NOON)
    for version in (
        incident("A"),
        stale,
        closed,
        incident("B", "nobody", severity="P2"),
    ):
        deliver({INCIDENTS.log: [version]})
    original_summary = metrics.executive_summary
    incident_counts = []

    def summary_spy(model, board):
        incident_counts.append(model.incidents.count())
        return original_summary(model, board)

    monkeypatch.setattr(metrics, "executive_summary", summary_spy)
    kpis_df = streaming.stream_kpi_refresh(
        spark, source, target, pace=ONE_FILE_PER_BATCH
    )
    assert kpis_df.collect() == [(6, 2, 3, 5, 6)] and max(incident_counts) == 1
    for spec in (INCIDENTS.table, BOARD):
        commit_types = [
            commit_dir.name[9:]
            for commit_dir in sorted(Path(lake.path(spec.name)).glob("0*"))
        ]
        assert commit_types == ["full", "patch", "patch", "patches", "patch"]


def test_running_stream_ingests_new_files_and_appends_and_advances_as_of(
    spark, deliver, target
):
    just_after_start = NOON + timedelta(milliseconds=1)
    source = deliver({INCIDENTS.log: [incident("A", updated_at=just_after_start)]})
    lake = Lake(spark, target)

    def wait_for_row_count(expected: int) -> None:
        deadline = time.monotonic() + 120
        while not (
            lake.has(INCIDENTS.table) and lake.read(INCIDENTS.table).count() == expected
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    options = dict(as_of=NOON, pace=Pace(every=timedelta(milliseconds=200)))
    null_timestamp_version = incident("A", status="CLOSED", updated_at=None)
    with ThreadPoolExecutor() as pool:
        pool.submit(
            streaming.stream_current_incidents, spark, source, target, **options
        )
        try:
            wait_for_row_count(1)
            deliver({INCIDENTS.log: [incident("B"), null_timestamp_version]})
            wait_for_row_count(2)
            appended_df = rows_to_table(spark, [incident("C")], INCIDENTS.log)
            Lake(spark, source).append(INCIDENTS.log, appended_df)
            wait_for_row_count(3)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert (
        lake.read(INCIDENTS.table).filter("incident_id = 'A'").first().status
        == "CLOSED"
    )
