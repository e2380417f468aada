"""Edge-case tests for reports, checked against manually calculated results."""

from datetime import date, timedelta

from opslake import jobs, reports
from opslake.schema import (
    ACCOUNTS,
    AUDIT,
    BRIDGE,
    EXPORT_FILES,
    INCIDENTS,
    MIRROR,
    ORDERS,
    STATUS_EDITS,
    TECHNICIANS,
    WRITEBACK,
)
from tests import small_carrier
from tests.small_carrier import (
    NOON,
    make_account,
    make_assignment,
    at,
    make_edit,
    incident,
    make_order,
    overlay,
    make_technician,
)
from tests.support import to_multiset, collect_by_position

TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)


def test_repeat_incident_rate_uses_inclusive_seven_day_window(spark, deliver):
    resolved_at = at("05-10 00:00")
    week = timedelta(days=7)
    delays = {
        "EARLY": -TICK,
        "AT_ONCE": timedelta(0),
        "LAST": week,
        "LATE": week + TICK,
    }
    rows = [incident("first", opened_at=at("05-01 00:00"), resolved_at=resolved_at)]
    rows += [
        incident(name, market=name, opened_at=resolved_at + delays[name])
        for name in delays
    ]
    rows += [
        incident(
            "other",
            "ACC-2",
            "ELSEWHERE",
            opened_at=resolved_at,
            resolved_at=resolved_at,
        )
    ]
    rates_df = reports.repeat_incident_rate(spark, deliver({INCIDENTS.log: rows}))
    assert dict(rates_df["market", "repeat_rate"].collect()) == dict(
        DALLAS=0, EARLY=0, AT_ONCE=1, LAST=1, LATE=0, ELSEWHERE=0
    )


def test_slowest_mttr_rounds_half_away_from_zero_and_breaks_ties_by_market(
    spark, deliver
):
    hours_by_market = {
        "B": [1, 0, 0, 0],
        None: [1, 0, 0],
        "A": [-1, 0, 0, 0],
        "C": [23] + [0] * 19,
    }
    rows = [
        incident(
            f"{market}{n}",
            market=market,
            opened_at=NOON,
            resolved_at=NOON + hours * HOUR,
        )
        for market, durations in hours_by_market.items()
        for n, hours in enumerate(durations)
    ]
    slowest_df = reports.slowest_mttr(spark, deliver({INCIDENTS.log: rows}), as_of=NOON)
    assert to_multiset(slowest_df) == to_multiset(
        [(1, "C", 1.2, 20), (2, None, 0.3, 3), (3, "B", 0.3, 4), (4, "A", -0.3, 4)]
    )


def test_tied_markets_share_rank_and_top_position(spark, deliver):
    markets = list(enumerate(["A", "a", None, None, "B"]))
    source = deliver(
        {
            ORDERS.log: [
                make_order(str(n), "pending", market) for n, market in markets
            ],
            INCIDENTS.log: [incident(str(n), market=market) for n, market in markets],
        }
    )
    ranking_df = reports.order_backlog_ranking(spark, source)
    assert to_multiset(ranking_df) == to_multiset(
        [("A", 2, 1), (None, 2, 1), ("B", 1, 3)]
    )
    top_markets_df = reports.top_market_by_severity(spark, source)
    assert to_multiset(top_markets_df) == to_multiset(
        [("P1", "A", 2, 5), ("P1", None, 2, 5)]
    )
    by_market_df = reports.open_incidents_by_market(
        spark, source, order_by=["market", "severity"]
    )
    assert [row.market for row in by_market_df.collect()] == [None, "A", "B"]


def test_dashboards_handle_null_labels_and_overlays(spark, deliver):
    source = deliver(
        {
            INCIDENTS.log: [
                incident("plain"),
                incident("blank", market=None, severity=None, service_type=None),
                incident("resolved"),
                incident("closed"),
            ],
            MIRROR: [overlay("resolved", "RESOLVED")],
            WRITEBACK: [overlay("closed", "CLOSED")],
            ORDERS.log: [make_order("1", market=None), make_order("2", None)],
            TECHNICIANS.log: [
                make_technician("free"),
                make_technician("unknown", status=None),
                make_technician("away", None, "OFF_DUTY"),
            ],
            BRIDGE: [make_assignment("plain", "free")] * 2,
        }
    )
    assert to_multiset(reports.ops_dashboard(spark, source)) == to_multiset(
        [
            ("markets", "DALLAS", 1, 1),
            ("markets", None, 1, 0),
            ("severity", "P1", 1, None),
            ("severity", None, 1, None),
            ("orders", None, 1, None),
            ("technicians", "DALLAS", 1, 0),
            ("technicians", None, 0, 1),
        ]
    )
    assert to_multiset(reports.analytics_dashboard(spark, source)) == to_multiset(
        [
            ("order_status", "PROVISIONING", 1, None),
            ("order_status", None, 1, None),
            ("service_mix", "FIBER", 2, None),
            ("service_mix", None, 1, None),
            ("status_mix", "OPEN", 3, None),
            ("status_mix", "RESOLVED", 1, None),
            ("technicians", "DALLAS", 2, 1),
        ]
    )


def test_exposure_excludes_unknown_accounts_and_counts_only_past_dates_as_overdue(
    spark, deliver
):
    promised_dates = [date(2026, 6, 4), date(2026, 6, 5), None]
    source = deliver(
        {
            ACCOUNTS.log: [
                make_account(name) for name in ("ACC-1001", "troubled", "calm")
            ],
            ORDERS.log: [
                make_order(str(day), promised_date=day) for day in promised_dates
            ],
            INCIDENTS.log: [
                incident("1", "troubled", opened_at=None),
                incident("2", "troubled", severity="P2", opened_at=NOON),
                incident("3", "calm", status="CLOSED"),
                incident("4", "nobody"),
            ],
        }
    )
    exposure_df = reports.account_exposure(spark, source, as_of=NOON).drop(
        "account_name", "tier"
    )
    assert to_multiset(exposure_df) == to_multiset(
        [("ACC-1001", 0, 0, None, 3, 1), ("troubled", 2, 1, NOON, 0, 0)]
    )


def test_orphan_rate_threshold_is_one_in_ten_thousand(spark, deliver):
    assignments = [make_assignment("INC-9001", "TECH-202")] * 9997
    assignments += [
        make_assignment("inc-9001", "TECH-X"),
        make_assignment("INC-9001", "TECH-202 "),
    ]
    deliver(small_carrier.tables())
    rates_df = reports.orphan_rate_check(spark, deliver({BRIDGE: assignments}))
    assert to_multiset(rates_df) == to_multiset(
        [
            ("service_incident", "customer_account_id", 5, 0, 0.0, True),
            ("service_order", "customer_account_id", 5, 0, 0.0, True),
            (BRIDGE.name, "incident_id", 10_000, 1, 0.01, True),
            (BRIDGE.name, "technician_id", 10_000, 2, 0.02, False),
            (MIRROR.name, "incident_id", 0, 0, None, True),
        ]
    )


def test_top_overlay_is_stale_only_if_strictly_older_and_queue_can_ignore_it(
    spark, deliver
):
    deliver(small_carrier.tables())
    tied_overlay = overlay("INC-9002", "CLOSED", updated_at=at("06-05 08:00"))
    source = deliver(
        {
            MIRROR: [
                tied_overlay,
                overlay("INC-9004", "open"),
                overlay("INC-9005", "CLOSED"),
            ],
            WRITEBACK: [overlay("INC-9001", "CLOSED"), overlay("INC-9005", "OPEN")],
        }
    )
    stale_df = reports.stale_overlay_report(spark, source)[
        "incident_id", "layer", "hides_open"
    ]
    assert to_multiset(stale_df) == to_multiset(
        [("INC-9001", "writeback", True), ("INC-9004", "mirror", True)]
    )
    for layer, expected_first_id in [("writeback", "INC-9005"), ("mirror", "INC-9001")]:
        queue_df = reports.triage_queue(spark, source, layer=layer)
        assert collect_by_position(queue_df, "incident_id") == [
            expected_first_id,
            "INC-9003",
        ]


def test_timeline_breaks_timestamp_ties_by_source_then_sequence(spark, deliver):
    audit_entry = dict(audit_id="A1", tool_name="look", created_at=NOON)
    source = deliver(
        {
            INCIDENTS.log: [incident("I", seq=n, updated_at=None) for n in (10, 9, 9)],
            STATUS_EDITS: [
                make_edit(2, "I", "x", edited_at=NOON),
                make_edit(3, "I", None),
                make_edit(4, "", ""),
            ],
            BRIDGE: [make_assignment("I", "T", assigned_at=NOON)] * 2,
            AUDIT: [
                dict(audit_entry, query_text="x incident_id=I, incident_id=J"),
                dict(audit_entry, audit_id="A2", query_text="market=I"),
            ],
        }
    )
    timeline_df = reports.incident_timeline(spark, source, as_of=NOON)
    assert collect_by_position(timeline_df, "record_ref") == [
        "3",
        "9",
        "10",
        "2",
        "T",
        "A1",
    ]


def test_state_at_assignment_uses_versions_as_of_assignment_time(spark, deliver):
    opened_at = NOON + timedelta(seconds=1.9)
    source = deliver(
        {
            BRIDGE: [
                make_assignment("I", name, assigned_at=NOON)
                for name in ("T", "T", "unknown")
            ],
            INCIDENTS.log: [
                incident("I", severity="P3", updated_at=NOON),
                incident(
                    "I",
                    market=None,
                    severity="p2",
                    updated_at=NOON,
                    opened_at=opened_at,
                ),
                incident("I", status="CLOSED", updated_at=NOON + TICK),
            ],
            TECHNICIANS.log: [
                make_technician("T", None),
                make_technician("T", skill="L3", updated_at=None),
            ],
        }
    )
    assert to_multiset(reports.state_at_assignment(spark, source)) == to_multiset(
        [
            ("I", "T", NOON, "P2", "OPEN", "AVAILABLE", "L2", -1, True),
            ("I", "unknown", NOON, "P2", "OPEN", None, None, -1, None),
        ]
    )


def test_delivery_performance_uses_first_promised_date(spark, deliver):
    order_histories = {
        "on time": [
            ("01", "PENDING", None),
            ("02", "PENDING", 3),
            ("03 12:00", "active", 2),
        ],
        "slipped": [("01", "PENDING", 3), ("04", "ACTIVE", 9), ("05", "CANCELLED", 3)],
        "no promise": [("01", "PENDING", None), ("01 12:00", "ACTIVE", None)],
        "waiting": [("01", "PENDING", 3)],
    }
    rows = [
        make_order(
            order_id,
            status,
            updated_at=at(f"06-{time}"),
            promised_date=day and date(2026, 6, day),
        )
        for order_id, history in order_histories.items()
        for time, status, day in history
    ]
    performance_df = reports.order_delivery_performance(
        spark, deliver({ORDERS.log: rows})
    )
    assert performance_df.collect() == [("DALLAS", "FIBER", 4, 1, 3, 1, 1, 2.0)]


def test_reconciliation_normalizes_both_sides_and_lists_mismatched_columns(
    spark, deliver
):
    export_json = """[
        {"account_id": 7, "account_name": " Zoë's Depot", "market": "dallas", "tier": "BUSINESS"},
        {"account_id": 7, "account_name": " Zoë's Depot", "market": "dallas", "tier": "enterprise"},
        {"account_id": "B", "market": "DALLAS", "tier": ""},
        {"account_id": "C"},
        {"tier": "BUSINESS"}
    ]"""
    logs = {entity.log: [] for entity in (INCIDENTS, ORDERS, TECHNICIANS)}
    logs[ACCOUNTS.log] = [
        make_account("7"),
        make_account("B", tier=None),
        make_account("D"),
        make_account(None),
    ]
    source = deliver(
        {
            **logs,
            EXPORT_FILES: [dict(file_id=1, entity=ACCOUNTS.feed, body=export_json)],
        }
    )
    assert to_multiset(
        jobs.migration_reconciliation(spark, source).drop("entity")
    ) == to_multiset(
        [
            ("7", "equal", None),
            ("B", "different", "account_name,tier"),
            ("C", "only_export", None),
            ("D", "only_lake", None),
        ]
    )
