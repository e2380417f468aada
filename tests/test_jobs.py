"""Tests for batch job outputs, idempotency and recovery from partial failures."""

from pathlib import Path

import pytest

from opslake import Lake, jobs, reports
from opslake.schema import (
    ACCOUNTS,
    AUDIT,
    BOARD,
    BRIDGE,
    DISPATCH_REQUESTS,
    EDIT_SEQS,
    ENTITIES,
    EXPORT_FILES,
    INCIDENTS,
    MIRROR,
    ORDERS,
    STATUS_EDITS,
    TECHNICIANS,
    TRIAGE_CALLS,
    WRITEBACK,
    TableSpec,
)
from opslake.semantic import METRIC_VIEWS
from opslake.sources.rows import rows_to_table
from opslake.sources.store import get_store_or_fallback
from tests import small_carrier
from tests.small_carrier import (
    NOON,
    make_account,
    make_assignment,
    at,
    make_call,
    make_edit,
    incident,
    make_order,
    overlay,
    make_request,
    make_technician,
)
from tests.support import assert_matches_sql, to_multiset, stopped_at


@pytest.fixture
def lake(spark, target):
    return Lake(spark, target)


def read_saved_table(lake: Lake, name: str, **column_types: str):
    return lake.read(TableSpec(name, column_types))


def read_replica(lake: Lake, spec: TableSpec):
    return get_store_or_fallback(None, lake).read(spec)


@pytest.mark.parametrize(
    "job",
    [
        jobs.agent_update_status,
        jobs.bootstrap_landing,
        jobs.feed_status_changes,
        jobs.ops_store_backfill,
        jobs.propose_assignments,
        jobs.replica_snapshot_sync,
        jobs.snapshot_merge_export,
        jobs.update_assigned_technicians,
        jobs.upsert_writeback,
    ],
)
def test_job_is_idempotent(spark, odd, target, job):
    job(spark, odd, target)
    assert_matches_sql(job(spark, odd, target), job.__name__, odd)


def test_refreshed_lake_serves_reports_without_source(spark, odd, target):
    jobs.refresh_lake(spark, odd, target)
    for report in (
        reports.technician_utilization,
        reports.assignment_audit_coverage,
        reports.incident_mttr,
        reports.daily_incident_trend,
        reports.incidents_opened_since,
    ):
        assert_matches_sql(report(spark, target), report.__name__, odd)


def test_board_refresh_is_atomic_for_readers(spark, deliver, lake):
    source = deliver(small_carrier.tables())
    jobs.refresh_dispatch_board(spark, source, lake.root, namespace="dispatching")
    deliver({INCIDENTS.log: [incident("INC-9006")]})
    with stopped_at(BOARD.name):
        jobs.refresh_dispatch_board(spark, source, lake.root, namespace="dispatching")
    assert spark.table("dispatch_board").count() == lake.read(BOARD).count() == 5

    jobs.refresh_dispatch_board(spark, source, lake.root, namespace="dispatching")
    assert spark.newSession().table("dispatching.dispatch_board").count() == 6
    assert to_multiset(read_replica(lake, INCIDENTS.table)) == to_multiset(
        lake.read(INCIDENTS.table)
    )


def test_board_refresh_preserves_edited_mirror_rows_and_updates_derived_rows(
    spark, deliver, lake
):
    source = deliver(
        {**small_carrier.tables(), STATUS_EDITS: [make_edit(1, "INC-9001", "EDITED")]}
    )
    jobs.medallion_refresh(spark, source, lake.root)
    jobs.agent_update_status(spark, source, lake.root)
    closed_incidents = [
        incident(incident_id, status="CLOSED")
        for incident_id in ("INC-9001", "INC-9002")
    ]
    board_df = jobs.refresh_dispatch_board(
        spark, deliver({INCIDENTS.log: closed_incidents}), lake.root
    )
    status_by_id = dict(board_df.select("incident_id", "incident_status").collect())
    assert (status_by_id["INC-9001"], status_by_id["INC-9002"]) == ("EDITED", "CLOSED")


def test_semantic_setup_overwrites_existing_lake_and_publishes_all_views(
    spark, carrier, odd, lake
):
    jobs.refresh_lake(spark, carrier, lake.root)
    summary_df = jobs.semantic_setup(spark, odd, lake.root, namespace="operations")
    assert_matches_sql(summary_df, "semantic_setup", odd)
    new_session = spark.newSession()
    for name in [*METRIC_VIEWS, BOARD.name]:
        assert (
            to_multiset(new_session.table(f"operations.{name}"))
            == to_multiset(spark.table(name))
            != to_multiset([])
        )
    for spec in (INCIDENTS.table, MIRROR):
        assert to_multiset(read_replica(lake, spec)) == to_multiset(
            lake.read(spec).filter("incident_id IS NOT NULL")
        )


def test_bootstrap_reports_malformed_files_and_creates_state_tables(
    spark, deliver, lake
):
    # The second payload is intentionally truncated.
    payloads = ['[{"account_id": 7}]', '[{"account_id"']
    export_files = [
        dict(file_id=i, entity=ACCOUNTS.feed, body=payload)
        for i, payload in enumerate(payloads)
    ]
    jobs.bootstrap_landing(spark, deliver({EXPORT_FILES: export_files}), lake.root)
    assert [lake.read(entity.log).count() for entity in ENTITIES] == [1, 0, 0, 0]
    assert read_saved_table(lake, "unreadable_exports", file_id="bigint").collect() == [
        (1,)
    ]
    assert lake.has(BRIDGE) and lake.has(AUDIT)


def test_redeploy_overwrites_and_exports_catalog_tables(spark, carrier, odd, lake):
    jobs.deploy_model_catalog(spark, carrier, lake.root, namespace="deployed").collect()
    health_df = jobs.deploy_model_catalog(spark, odd, lake.root, namespace="deployed")
    assert_matches_sql(health_df, "deploy_model_catalog", odd)
    assert_matches_sql(
        spark.newSession().table("deployed.service_order"), "conform_orders", odd
    )
    exported_df = reports.conform_incidents(spark, lake.path("export"))
    assert_matches_sql(exported_df, "conform_incidents", odd)


def test_append_batch_updates_summary_metrics(spark, carrier, lake):
    def ingest_batch(batch: str | dict) -> list:
        if isinstance(batch, dict):
            batch = {
                entity: rows_to_table(spark, batch[entity], entity.table)
                for entity in batch
            }
        rows = jobs.append_batch(spark, batch, lake.root, as_of=NOON).collect()
        metrics = {row.metric: row[1:] for row in rows}
        return [
            metrics[name] for name in reports.executive_summary(spark, carrier).columns
        ]

    assert ingest_batch(carrier) == [(0, 5), (0, 2), (0, 3), (0, 5)]
    orders_layout = lake.layout(ORDERS.log)
    outage_batch = {INCIDENTS: [incident("INC-L1", updated_at=NOON)], ORDERS: []}
    assert ingest_batch(outage_batch) == [(5, 6), (2, 3), (3, 3), (5, 5)]
    assert lake.layout(ORDERS.log) == orders_layout

    mixed_batch = {
        INCIDENTS: [
            incident("INC-L2", "ACC-1004", "CHICAGO", "P2", updated_at=NOON),
            incident(
                "INC-9004", "ACC-1004", "CHICAGO", "P2", "IN_PROGRESS", updated_at=NOON
            ),
            incident("INC-9001", status="CLOSED", updated_at=at("06-01 00:00")),
        ],
        ORDERS: [make_order("ORD-L1", updated_at=NOON)],
    }
    assert ingest_batch(mixed_batch) == [(6, 7), (3, 3), (3, 4), (5, 5)]
    assert lake.read(INCIDENTS.log).count() == 9
    escalated_filter = "incident_id = 'INC-9004'"
    assert lake.read(BOARD).filter(escalated_filter).first()[2:4] == (
        "P2",
        "IN_PROGRESS",
    )
    assert (
        read_replica(lake, MIRROR).filter(escalated_filter).first().status
        == "IN_PROGRESS"
    )
    assert to_multiset(read_replica(lake, INCIDENTS.table)) == to_multiset(
        reports.conform_incidents(spark, lake.root)
    )


def test_retried_append_writes_each_record_exactly_once(spark, odd, lake):
    with stopped_at(BOARD.name):
        jobs.append_and_refresh(spark, odd, lake.root)
    jobs.append_and_refresh(spark, odd, lake.root)
    assert to_multiset(lake.read(INCIDENTS.log)) == to_multiset(
        Lake(spark, odd).read(INCIDENTS.log)
    )
    assert lake.read(BOARD).count() == reports.dispatch_board(spark, odd).count()


def test_incremental_refresh_rewrites_only_affected_incidents(spark, deliver, lake):
    source = deliver(small_carrier.tables())
    deliver({INCIDENTS.log: [incident("untouched")]})
    jobs.refresh_dispatch_board(spark, source, lake.root)
    new_timestamps = dict(updated_at=NOON, landed_at=NOON)
    deliver(
        {
            INCIDENTS.log: [incident("INC-9001", "ACC-X", **new_timestamps)],
            ACCOUNTS.log: [make_account("ACC-1002", tier="BUSINESS", **new_timestamps)],
            TECHNICIANS.log: [make_technician("TECH-301", **new_timestamps)],
            BRIDGE: [make_assignment("INC-9004", "TECH-401", assigned_at=NOON)],
            MIRROR: [overlay("INC-9005", "CLOSED", updated_at=NOON)],
        }
    )
    diff_df = jobs.incremental_board_refresh(spark, source, lake.root, since=NOON)
    assert to_multiset(diff_df.select("copies_change")) == to_multiset(
        [(-1,)] * 5 + [(1,)] * 4
    )
    (patch_path,) = lake.layout(BOARD).patches
    assert spark.read.parquet(patch_path).filter("incident_id = 'untouched'").isEmpty()

    assert jobs.incremental_board_refresh(
        spark, source, lake.root, since=NOON
    ).isEmpty()
    assert to_multiset(lake.read(BOARD)) == to_multiset(
        reports.dispatch_board(spark, source)
    )


def test_change_sync_recovers_from_failure_after_writing_change_feed(spark, odd, lake):
    get_store_or_fallback(None, lake).replace(MIRROR, Lake(spark, odd).read(MIRROR))
    with stopped_at(MIRROR.name):
        jobs.replica_change_sync(spark, odd, lake.root)
    assert not read_saved_table(lake, "mirror_changes", change_type="string").isEmpty()
    assert_matches_sql(
        jobs.replica_change_sync(spark, odd, lake.root), "replica_change_sync", odd
    )
    rerun_df = jobs.replica_change_sync(spark, odd, lake.root)
    assert rerun_df.select("change_type").distinct().collect() == [("none",)]


def test_upsert_writeback_creates_table_and_quarantines_rejected_edits(
    spark, deliver, lake
):
    edits = [
        make_edit(1, None, "OPEN"),
        make_edit(2, "I", ""),
        make_edit(3, "I", "x", "note"),
        make_edit(4, "I", "ok"),
    ]
    writeback_df = jobs.upsert_writeback(
        spark, deliver({STATUS_EDITS: edits * 2}), lake.root
    )
    assert writeback_df.collect() == [
        ("I", "OK", None, at("06-05 09:00"), "ops_console")
    ]
    assert to_multiset(
        read_saved_table(lake, "rejected_edits", edit_id="bigint", reason="string")
    ) == to_multiset([(1, "missing_incident_id"), (2, "missing_status")])


def test_batched_agent_updates_match_sequential_updates(spark, odd):
    source_lake = Lake(spark, odd)
    expected_by_id = {
        row.incident_id: row.asDict() for row in source_lake.read(MIRROR).collect()
    }
    for edit in (
        source_lake.read(STATUS_EDITS).orderBy("edited_at", "edit_id").collect()
    ):
        if edit.incident_id is None or not edit.status:
            continue
        if edit.ops_notes:
            row = expected_by_id.setdefault(
                edit.incident_id, dict.fromkeys(MIRROR.columns)
            )
            row.update(incident_id=edit.incident_id, ops_notes=edit.ops_notes)
        if edit.incident_id in expected_by_id:
            author = "incident_triage" if edit.edited_by is None else edit.edited_by
            row = expected_by_id[edit.incident_id]
            row.update(status=edit.status, updated_at=edit.edited_at, updated_by=author)
    assert to_multiset(jobs.agent_update_status(spark, odd)) == to_multiset(
        [r.values() for r in expected_by_id.values()]
    )


@pytest.mark.parametrize(
    "table", [BRIDGE, WRITEBACK, AUDIT], ids=lambda spec: spec.name
)
def test_dispatch_is_applied_exactly_once_after_partial_failure(
    spark, deliver, lake, table
):
    deliver(small_carrier.tables())
    requests = [
        make_request(1, "closed", "TECH-202"),
        make_request(2, "INC-9001", "TECH-302"),
        make_request(3, "INC-9001", "TECH-203", approved=False),
    ]
    source = deliver(
        {
            INCIDENTS.log: [incident("closed", status="CLOSED")],
            DISPATCH_REQUESTS: requests * 2,
        }
    )
    with stopped_at(table.name):
        jobs.approve_dispatch(spark, source, lake.root)
    assert lake.read(AUDIT).isEmpty()
    for _ in range(2):
        bridge_df = jobs.approve_dispatch(spark, source, lake.root)

    assert to_multiset(
        bridge_df.select("technician_id", "assignment_status", "writeback_notes")
    ) == to_multiset(
        [
            ("TECH-301", "CONFIRMED", None),
            ("TECH-202", "CONFIRMED", "Agent dispatch approved — TECH-202 assigned"),
        ]
    )
    assert lake.read(WRITEBACK).drop("ops_notes").collect() == [
        ("closed", "DISPATCHED", at("06-05 10:00"), "ops_console")
    ]
    assert lake.read(AUDIT).count() == 2
    rejected_df = read_saved_table(
        lake, "rejected_requests", request_id="bigint", verdict="string"
    )
    assert rejected_df.collect() == [(2, "market_mismatch")]


def test_dispatch_audit_trail_records_each_tool_call_exactly_once(cluster, odd, lake):
    accepted_rows = (
        reports.validate_dispatch(cluster, odd).filter("verdict = 'accepted'").collect()
    )
    requests_by_id = {
        r.request_id: r for r in Lake(cluster, odd).read(DISPATCH_REQUESTS).collect()
    }
    expected = []
    for request_id, incident_id, technician_id, *_ in accepted_rows:
        request = requests_by_id[request_id]
        assignment_args = f"incident_id={incident_id}, technician_id={technician_id}"
        status_args = f"incident_id={incident_id}, status=DISPATCHED"
        tool_calls = {
            True: [
                ("assign_technician", assignment_args),
                ("update_incident_status", status_args),
            ],
            None: [("assign_technician", f"PROPOSED {assignment_args}")],
            False: [],
        }[request.approved]
        user = "ops_console" if request.requested_by is None else request.requested_by
        for tool, query_text in tool_calls:
            expected.append(
                (
                    request_id,
                    tool,
                    "incident_triage",
                    user,
                    query_text,
                    request.requested_at,
                )
            )

    first_run_rows = to_multiset(jobs.dispatch_audit_trail(cluster, odd, lake.root))
    audit_df = jobs.dispatch_audit_trail(cluster, odd, lake.root)
    assert to_multiset(audit_df) == first_run_rows
    assert (
        to_multiset(audit_df.drop("audit_id", "result_summary"))
        == to_multiset(expected)
        != to_multiset([])
    )
    audit_ids = [row.audit_id for row in lake.read(AUDIT).collect()]
    assert (
        len(audit_ids)
        == len(set(audit_ids))
        == Lake(cluster, odd).read(AUDIT).count() + len(expected)
    )


def test_each_answered_call_is_audited_exactly_once(spark, deliver, lake):
    calls = [
        make_call(1, "search_incidents", market="dallas", severity=""),
        make_call(2, "search_incidents", keyword="meteor"),
        make_call(3, "recommend_technician", market="atlanta"),
        make_call(4, "recommend_technician", market=" "),
    ]
    source = deliver({**small_carrier.tables(), TRIAGE_CALLS: calls * 2})
    for job in (
        jobs.search_incidents,
        jobs.recommend_technicians,
        jobs.search_incidents,
    ):
        job(spark, source, lake.root)
    assert to_multiset(
        lake.read(AUDIT).select("query_text", "result_summary")
    ) == to_multiset(
        [
            ("search_incidents market=dallas", "2 matches shown"),
            ("search_incidents keyword=meteor", "0 matches shown"),
            ("recommend_technician market=ATLANTA", "1 technicians shown"),
        ]
    )


def test_status_changes_get_unique_sequence_numbers_and_update_current_state(
    spark, deliver
):
    source = deliver({INCIDENTS.log: [incident("I", seq=40)], STATUS_EDITS: []})
    assert jobs.feed_status_changes(spark, source, source).isEmpty()
    assert not Path(source, INCIDENTS.log.name).exists()

    deliver(
        {
            STATUS_EDITS: [
                make_edit(8, "I", "in_progress", technician_id="T"),
                make_edit(7, "I", "x"),
            ]
        }
    )
    for _ in range(2):
        jobs.feed_status_changes(spark, source, source)
    log_df = Lake(spark, source).read(INCIDENTS.log)
    expected = [(40, "OPEN"), (EDIT_SEQS[7], "x"), (EDIT_SEQS[8], "in_progress")]
    assert to_multiset(log_df["seq", "status"]) == to_multiset(expected)
    current_row = reports.conform_incidents(spark, source).first()
    assert (current_row.status, current_row.assigned_technician_id) == (
        "IN_PROGRESS",
        "T",
    )


def test_export_without_updates_matches_snapshot(spark, carrier, lake):
    jobs.snapshot_merge_export(spark, carrier, lake.root, since=NOON, as_of=NOON)
    for entity in ENTITIES:
        assert to_multiset(lake.read(entity.log)) == to_multiset(
            Lake(spark, carrier).read(entity.log)
        )


def test_cutover_validation_passes_after_successful_migration(spark, deliver, lake):
    source = deliver(
        {**small_carrier.tables(), STATUS_EDITS: [make_edit(1, "INC-9001", "CLOSED")]}
    )

    def get_failed_checks() -> set:
        report_df = jobs.cutover_validation(spark, source, lake.root, as_of=NOON)
        return {row.check_name for row in report_df.collect() if not row.passed}

    assert get_failed_checks() == {"row_count_parity", "writeback_roundtrip"}
    jobs.medallion_refresh(spark, source, lake.root)
    jobs.upsert_writeback(spark, source, lake.root)
    assert get_failed_checks() == set()


def test_compaction_preserves_rows(spark, odd, lake):
    lake.replace(WRITEBACK, Lake(spark, odd).read(WRITEBACK))
    jobs.upsert_writeback(spark, odd, lake.root)
    table_sizes_df = jobs.compact_lake(spark, lake.root, lake.root)
    assert lake.layout(WRITEBACK).patches == [] and len(lake.superseded(WRITEBACK)) == 2
    assert_matches_sql(lake.read(WRITEBACK), "upsert_writeback", odd)
    assert dict(table_sizes_df["table_name", "row_count"].collect())[WRITEBACK.name] > 0
