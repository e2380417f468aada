"""Test that successive jobs on one lake lose no data, stay consistent and update the catalog."""

from functools import partial
from pathlib import Path

import pytest

from opslake import Lake, Model, jobs, reports, streaming
from opslake.schema import (
    BATCH_SEQS,
    BOARD,
    BRIDGE,
    DISPATCH_REQUESTS,
    INCIDENTS,
    MIRROR,
    ORDERS,
    STATUS_EDITS,
    TECHNICIANS,
)
from opslake.semantic import METRIC_VIEWS
from opslake.sources.rows import rows_to_table
from opslake.sources.store import get_store_or_fallback
from tests import small_carrier
from tests.small_carrier import (
    NOON,
    make_assignment,
    at,
    make_edit,
    incident,
    overlay,
    make_request,
)
from tests.support import to_multiset

LATE = dict(updated_at=NOON, landed_at=NOON)


@pytest.fixture
def lake(spark, target):
    return Lake(spark, target)


def collect_metrics(df) -> dict:
    return {row.metric: row[1:] for row in df.collect()}


def test_feed_seq_does_not_collide_with_edit_generated_version(spark, deliver, lake):
    tables = small_carrier.tables()
    source = deliver(
        {**tables, STATUS_EDITS: [make_edit(1, "INC-9004", "IN_PROGRESS")]}
    )
    append = partial(
        jobs.append_and_refresh, spark, source, lake.root, since=NOON, as_of=NOON
    )
    append()
    jobs.feed_status_changes(spark, source, lake.root, as_of=NOON)
    next_seq = max(row["seq"] for row in tables[INCIDENTS.log]) + 1
    deliver({INCIDENTS.log: [incident("INC-L1", seq=next_seq, **LATE)]})

    metric_changes = collect_metrics(append())
    assert (
        metric_changes["total_open_incidents"],
        metric_changes["open_p1_incidents"],
    ) == ((5, 6), (2, 3))
    assert lake.read(INCIDENTS.log).select("seq").dropna().distinct().count() == 7
    board_statuses = dict(lake.read(BOARD)["incident_id", "incident_status"].collect())
    assert (board_statuses["INC-L1"], board_statuses["INC-9004"]) == (
        "OPEN",
        "IN_PROGRESS",
    )


def test_small_appends_assign_sequence_numbers_without_full_rewrites(
    spark, carrier, lake
):
    def list_snapshot_dirs() -> set:
        snapshot_dirs = Path(lake.root).rglob("*-full")
        return {path for path in snapshot_dirs if path.parent.name != "refresh_clock"}

    jobs.refresh_lake(spark, carrier, lake.root)
    initial_snapshots = list_snapshot_dirs()
    for statuses, expected_change in [
        (["OPEN", "CLOSED"], (5, 4)),
        (["DISPATCHED"], (4, 5)),
    ]:
        tied_versions = [incident("INC-9001", status=status) for status in statuses]
        batch = {INCIDENTS: rows_to_table(spark, tied_versions, INCIDENTS.table)}
        assert (
            collect_metrics(jobs.append_batch(spark, batch, lake.root))[
                "total_open_incidents"
            ]
            == expected_change
        )
    assert list_snapshot_dirs() == initial_snapshots
    seqs = sorted(row.seq for row in lake.read(INCIDENTS.log).collect())
    assert seqs[5:] == list(BATCH_SEQS[1:4])
    assert (
        lake.read(BOARD).filter("incident_id = 'INC-9001'").first()[3] == "DISPATCHED"
    )


@pytest.mark.parametrize(
    ("refresh", "options"),
    [
        (jobs.refresh_lake, {}),
        (jobs.refresh_dispatch_board, {}),
        (jobs.incremental_board_refresh, {"since": NOON}),
        (jobs.append_and_refresh, {"since": NOON}),
        (streaming.stream_kpi_refresh, {}),
    ],
)
def test_every_refresh_matches_full_rebuild(spark, deliver, lake, refresh, options):
    source = deliver(small_carrier.tables())
    jobs.refresh_lake(spark, source, lake.root)
    versions = [incident("INC-9001", status="CLOSED", **LATE), incident("new", **LATE)]
    deliver({INCIDENTS.log: versions})
    if refresh is not streaming.stream_kpi_refresh:
        deliver({BRIDGE: [make_assignment("INC-9004", "TECH-401", assigned_at=NOON)]})
    refresh(spark, source, lake.root, **options)

    store = get_store_or_fallback(None, lake)
    expected_mirror = to_multiset(reports.ops_mirror(spark, source))
    assert to_multiset(lake.read(BOARD)) == to_multiset(
        reports.dispatch_board(spark, source)
    )
    assert (
        to_multiset(store.read(MIRROR))
        == to_multiset(lake.read(MIRROR))
        == expected_mirror
    )
    assert to_multiset(store.read(INCIDENTS.table)) == to_multiset(
        reports.conform_incidents(spark, source)
    )


def test_warns_when_lake_table_shadows_source(spark, carrier, lake, caplog):
    lake.replace(BRIDGE, rows_to_table(spark, [], BRIDGE))
    jobs.refresh_dispatch_board(spark, carrier, lake.root)
    assert f"has its own {BRIDGE.name}" in caplog.text


@pytest.mark.parametrize("namespace", [None, "following"])
def test_registered_views_reflect_appends_and_dispatches(
    spark, deliver, lake, namespace
):
    requests = {DISPATCH_REQUESTS: [make_request(1, "INC-9001", "TECH-202")]}
    source = deliver(small_carrier.tables() | requests)
    jobs.refresh_lake(
        spark, source, lake.root, as_of=at("06-05 09:00"), namespace=namespace
    )
    deliver({INCIDENTS.log: [incident("INC-L1", **LATE)]})
    jobs.append_and_refresh(spark, source, lake.root, since=NOON, as_of=NOON)
    jobs.approve_dispatch(spark, source, lake.root)

    def read_table(name: str):
        return (
            spark.newSession().table(f"{namespace}.{name}")
            if namespace
            else spark.table(name)
        )

    assert read_table("metric_executive_summary").collect() == [(6, 3, 3, 5)]
    assert read_table(BOARD.name).count() == 6
    for name, metric in METRIC_VIEWS.items():
        assert to_multiset(read_table(name)) == to_multiset(
            metric(Model.from_lake(lake, NOON))
        )


def test_metric_views_reflect_newly_landed_rows(spark, deliver, lake):
    deliver(small_carrier.tables())
    closed_incident = ("INC-9004", "ACC-1004", "CHICAGO", "P4", "CLOSED")
    new_batch = {
        INCIDENTS.log: [
            incident(*closed_incident, service_type="BROADBAND", **LATE),
            incident("INC-L1", market="dallas", **LATE),
            incident("INC-L2", service_type=None, **LATE),
        ],
        ORDERS.log: [small_carrier.make_order("ORD-5001", "ACTIVE", **LATE)],
        TECHNICIANS.log: [
            small_carrier.make_technician("TECH-201", status="AVAILABLE", **LATE)
        ],
        BRIDGE: [make_assignment("INC-9005", "TECH-301", "PROPOSED")],
    }
    changes_df = jobs.current_metric_views(
        spark, deliver(new_batch), lake.root, since=NOON, as_of=NOON
    )
    assert {row.view_name: row[1:] for row in changes_df.collect()} == {
        "open_incidents_by_market": (5, 4, 5, 6),
        "incident_mttr": (4, 5, 5, 7),
        "order_fulfillment_sla": (4, 5, 5, 5),
        "technician_utilization": (7, 6, 8, 8),
        "executive_summary": (1, 1, 5, 6),
    }


def test_deployed_tables_reflect_dispatch_exactly_once(spark, deliver, lake):
    requests = {DISPATCH_REQUESTS: [make_request(1, "INC-9001", "TECH-202")]}
    source = deliver(small_carrier.tables() | requests)
    jobs.deploy_model_catalog(spark, source, lake.root, namespace="shown")
    jobs.approve_dispatch(spark, source, lake.root)
    rerun_rows = jobs.current_named_tables(spark, source, lake.root).collect()
    for name, before, after, *_ in rerun_rows:
        expected = 1 if name.endswith("writeback") else 2
        assert (
            spark.newSession().table(f"shown.{name}").count()
            == before
            == after
            == expected
        )


def test_console_edit_survives_refreshes_and_syncs_to_lake(spark, deliver, lake):
    source = deliver(small_carrier.tables())
    store = get_store_or_fallback(None, lake)
    jobs.refresh_lake(spark, source, lake.root)
    edits = [
        overlay("INC-9001", "on hold ", updated_by="kim"),
        overlay("unknown", "OPEN"),
    ]
    store.upsert(MIRROR, rows_to_table(spark, edits, MIRROR))
    expected_mirror = to_multiset(store.read(MIRROR))
    jobs.refresh_lake(spark, source, lake.root)

    for _ in range(2):
        synced_df = jobs.store_edits_to_lake(spark, source, lake.root)
        assert (
            to_multiset(synced_df.drop("change_type"))
            == to_multiset(store.read(MIRROR))
            == expected_mirror
        )
    assert len(lake.layout(MIRROR).patches) == 1
    changes_df = synced_df.filter("change_type != 'none'")["incident_id", "change_type"]
    assert dict(changes_df.collect()) == {"INC-9001": "update", "unknown": "insert"}

    deliver({INCIDENTS.log: [incident("INC-9001", status="CLOSED", **LATE)]})
    jobs.append_and_refresh(spark, source, lake.root, since=NOON)
    assert (
        to_multiset(lake.read(MIRROR))
        == to_multiset(store.read(MIRROR))
        == expected_mirror
    )
