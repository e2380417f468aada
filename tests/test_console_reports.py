"""Test lists, panels, lookups and checks on small, dirty inputs against hand-computed results."""

from opslake import jobs, reports
from opslake.schema import (
    ACCOUNTS,
    AUDIT,
    BRIDGE,
    DISPATCH_REQUESTS,
    EXPORT_FILES,
    INCIDENTS,
    MIRROR,
    ORDERS,
    TECHNICIANS,
    WRITEBACK,
)
from tests import small_carrier
from tests.small_carrier import (
    NOON,
    make_account,
    make_assignment,
    at,
    incident,
    make_order,
    overlay,
    make_request,
    make_technician,
)
from tests.support import to_multiset, collect_by_position


def test_each_incident_list_uses_its_own_status_source(spark, deliver):
    incidents = [
        incident("INC-L1", status="closed", opened_at=NOON),
        incident("INC-S2", "no such account", opened_at=NOON),
        incident("inc-l3", opened_at=at("06-06 00:00")),
        incident("INC-S4", opened_at=None),
        incident(None, opened_at=NOON),
        incident("padded", status=" OPEN"),
    ]
    source = deliver(
        {
            ACCOUNTS.log: [make_account("ACC-1001")],
            INCIDENTS.log: incidents * 2,
            MIRROR: [
                overlay("INC-L1", "OPEN"),
                overlay("INC-S4", "open", updated_at=NOON),
            ],
            WRITEBACK: [overlay("inc-l3", "CLOSED")],
            BRIDGE: [
                *[make_assignment("INC-L1", "T1")] * 2,
                make_assignment("INC-L1", "T2", "CANCELLED"),
            ],
        }
    )

    def collect_column(report, column: str = "incident_id") -> list:
        return collect_by_position(report(spark, source), column)

    assert collect_column(reports.open_incident_list) == [
        "inc-l3",
        None,
        "INC-S2",
        "INC-S4",
    ]
    assert collect_column(reports.recent_board_rows) == [
        "inc-l3",
        None,
        "INC-L1",
        "INC-L1",
    ]
    assert collect_column(reports.recent_open_incidents) == [None, "INC-L1", "INC-S2"]
    assert collect_column(reports.recent_feed_incidents, "status") == [
        "OPEN",
        "OPEN",
        "open",
    ]
    edits_df = reports.recent_ops_edits(spark, source, limit=1)
    assert edits_df["incident_id", "store_rows", "incident_rows"].collect() == [
        ("INC-S4", 2, 6)
    ]


def test_recent_audit_breaks_timestamp_ties_by_id(spark, deliver):
    entries = [
        ("a", "incident_triage", at("06-01 00:00")),
        ("c", "incident_triage", NOON),
        ("b", "incident_triage", NOON),
        ("d", "Incident_Triage", NOON),
    ]
    rows = [
        dict(zip(("audit_id", "agent_name", "created_at"), entry)) for entry in entries
    ]
    audit_df = reports.recent_audit(spark, deliver({AUDIT: rows}))
    assert collect_by_position(audit_df, "audit_id") == ["b", "c", "a"]


def test_only_operator_incident_panels_apply_writeback(spark, deliver):
    codes = ["DALLAS", "DALLAS", "", None, "WACO", "dallas"], [
        "P1",
        "P2",
        "P1",
        "P4",
        "P9",
        "p1",
    ]
    rows = [incident(str(n), "ACC-1", *pair) for n, pair in enumerate(zip(*codes))]
    source = deliver({INCIDENTS.log: rows, WRITEBACK: [overlay("0", "CLOSED")]})
    market_counts = reports.market_open_counts(spark, source).collect()
    assert market_counts == [("DALLAS", 2, 1), (None, 1, 0), ("", 1, 1), ("WACO", 1, 0)]
    non_p1_counts = [("P2", 1), ("P4", 1), ("P9", 1)]
    assert reports.severity_mix(spark, source).collect() == [("P1", 2), *non_p1_counts]
    assert reports.severity_totals(spark, source).collect() == [
        ("P1", 3),
        *non_p1_counts,
    ]
    matrix_df = reports.market_severity_matrix(spark, source)
    assert to_multiset(matrix_df) == to_multiset(
        [("DALLAS", 2, 1, 0, 0), ("WACO", 0, 0, 0, 0)]
    )


def test_late_arriving_stale_version_does_not_revert_order_status(spark, deliver):
    rows = [
        make_order("1"),
        make_order("2", "provisioning", service=None),
        make_order("3", market=None),
    ]
    rows += [
        make_order("4", "ACTIVE", updated_at=NOON),
        make_order("4"),
        make_order("5", None),
    ]
    source = deliver({ORDERS.log: rows})
    assert to_multiset(reports.provisioning_by_service(spark, source)) == to_multiset(
        [("DALLAS", "FIBER", 1), ("DALLAS", None, 1), (None, "FIBER", 1)]
    )
    assert reports.provisioning_by_market(spark, source).collect() == [
        ("DALLAS", 2),
        (None, 1),
    ]
    totals = reports.order_status_totals(spark, source).collect()
    assert totals == [("PROVISIONING", 3), (None, 1), ("ACTIVE", 1)]


def test_technician_reports_handle_dirty_codes_and_duplicate_assignments(
    spark, deliver
):
    technicians = [
        make_technician("T1"),
        make_technician("T2", "dallas", "available", "l3", technician_name=" \tAda "),
        make_technician("T3", status=None),
        make_technician("T4", market=None),
        make_technician("T10", updated_at=None),
        make_technician("T10", status="OFF_DUTY"),
    ]
    assignments = [
        *[make_assignment("I", "T1")] * 2,
        make_assignment("I", "T2", "confirmed"),
    ]
    source = deliver(
        {
            TECHNICIANS.log: technicians,
            BRIDGE: [*assignments, make_assignment("I", "T9", "PROPOSED")],
        }
    )

    def collect_report(report, *columns: str):
        return to_multiset(report(spark, source, as_of=NOON).select(*columns))

    assert (
        collect_report(reports.conform_technicians, "technician_name", "skill_level")[
            "\tAda", "L3"
        ]
        == 1
    )
    assert collect_report(
        reports.technician_roster, "technician_id", "position"
    ) == to_multiset([("T3", 1), ("T2", 2), ("T1", 3), ("T10", 4), ("T4", 1)])
    matching = collect_report(
        reports.technicians_matching, "technician_id", "market_total", "overall_total"
    )
    assert matching == to_multiset([("T1", 2, 3), ("T10", 2, 3), ("T4", 1, 3)])
    assert collect_report(reports.technician_status_totals, "*") == to_multiset(
        [("DALLAS", 4, 1)]
    )
    assert collect_report(
        reports.active_assignments, "technician_id", "technician_status"
    ) == to_multiset([("T1", "AVAILABLE"), ("T1", "AVAILABLE"), ("T9", None)])


def test_request_lookups_match_exactly_on_trimmed_ids(spark, deliver):
    requests = [
        make_request(1, " INC-9001 ", "tech-201"),
        make_request(2, None, "TECH-202 "),
    ] * 2
    requests += [make_request(3, "INC-9001", "TECH-202")]
    edits = [overlay("INC-9001", "CLOSED")]
    source = deliver(
        {**small_carrier.tables(), DISPATCH_REQUESTS: requests, WRITEBACK: edits}
    )
    context_df = reports.lookup_dispatch_context(spark, source)
    assert to_multiset(
        context_df["request_id", "incident_status", "technician_id"]
    ) == to_multiset(
        [(1, "CLOSED", None), (2, None, "TECH-202"), (3, "CLOSED", "TECH-202")]
    )
    assert reports.lookup_incidents(spark, source).collect() == [
        ("INC-9001", "Line down", "P1", "CLOSED", "DALLAS", "FIBER")
    ]
    assert reports.lookup_technicians(spark, source).collect() == [
        ("TECH-202", "Name of TECH-202", "DALLAS", "L3", "AVAILABLE")
    ]


def test_customer_reports_use_incident_market_and_mirror_status(spark, deliver):
    deliver(small_carrier.tables())
    source = deliver(
        {
            INCIDENTS.log: [incident("away", "ACC-1005"), incident("unowned", None)],
            MIRROR: [overlay("INC-9001", "CLOSED")],
            WRITEBACK: [overlay("away", "CLOSED"), overlay("INC-9003", "CLOSED")],
            BRIDGE: [
                make_assignment("INC-9003", "TECH-301"),
                make_assignment("INC-9003", "unknown"),
            ],
        }
    )
    dallas_df = reports.open_incidents_for_tier(spark, source, market="Dallas")
    assert dallas_df["incident_id", "account_id"].collect() == [("away", "ACC-1005")]
    accounts_df = reports.accounts_with_open_incidents(spark, source)
    assert accounts_df["account_id", "market"].collect() == [("ACC-1005", "ATLANTA")]
    dispatched_df = reports.dispatched_with_technicians(spark, source)
    assert (
        dispatched_df["incident_id", "technician_id"].collect()
        == [("INC-9003", "TECH-301")] * 2
    )


def test_resolution_time_covers_full_month_and_truncates_hours_toward_zero(
    spark, deliver
):
    intervals = [
        ("05-31 20:00", "05-31 23:59"),
        ("05-31 21:01", "06-01 00:00"),
        ("07-01 01:58", "06-30 23:59"),
        ("06-30 00:00", "07-01 00:00"),
    ]
    rows = [
        incident(end, opened_at=at(start), resolved_at=at(end))
        for start, end in intervals
    ]
    means_df = reports.month_resolution_time(
        spark, deliver({INCIDENTS.log: rows}), as_of=NOON
    )
    assert means_df.collect() == [("FIBER", 0.5, 2)]


def test_incident_and_technician_id_collision_does_not_merge_groups(spark, deliver):
    pairs = ["1b", "1c", "1c", "2c", "2a", "ad"]
    rows = [
        *(make_assignment(*pair) for pair in pairs),
        make_assignment("2", "d", "CANCELLED"),
    ]
    assert to_multiset(
        reports.assignment_groups(spark, deliver({BRIDGE: rows}))
    ) == to_multiset(
        [("a", "a", 3, 2), ("b", "a", 3, 2), ("c", "a", 3, 2), ("d", "d", 1, 1)]
    )


def test_recurring_status_starts_new_history_interval(spark, deliver):
    day1, day2, day3 = (at(f"06-0{day} 00:00") for day in (1, 2, 3))
    versions = [
        ("open", day2),
        ("OPEN", day1),
        (None, day3),
        ("OPEN", day3),
        ("CLOSED", None),
    ]
    rows = [
        incident("I", status=status, updated_at=timestamp)
        for status, timestamp in versions
    ]
    history_df = reports.incident_status_history(
        spark, deliver({INCIDENTS.log: rows * 2})
    )
    assert to_multiset(history_df.drop("incident_id")) == to_multiset(
        [
            (1, "OPEN", day1, day3, 2),
            (2, None, day3, day3, 1),
            (3, "OPEN", day3, None, 1),
        ]
    )


def test_noisy_account_threshold_is_one_percent_of_rows_with_account_id(spark, deliver):
    account_ids = ["loud"] * 3 + [None] * 50 + [f"quiet{n}" for n in range(297)]
    source = deliver(
        {INCIDENTS.log: [incident("I", account_id) for account_id in account_ids]}
    )
    assert reports.noisy_accounts(spark, source).collect() == [("loud", 3, 300)]


def test_quality_checks_report_only_injected_violations(spark, deliver):
    deliver(small_carrier.tables())
    source = deliver(
        {
            INCIDENTS.log: [incident("bad", "nobody", severity=None, title="")] * 2,
            ORDERS.log: [make_order("padded", " ACTIVE")],
            BRIDGE: [make_assignment("INC-9003", "TECH-999")] * 2,
        }
    )
    assert to_multiset(
        reports.rule_violations(spark, source).drop("table_name")
    ) == to_multiset(
        [("bad", "valid_severity", None), ("padded", "valid_order_status", " ACTIVE")]
    )
    rule_results = (
        reports.expectations_report(spark, source).drop("table_name").collect()
    )
    assert to_multiset([row for row in rule_results if row[-1]]) == to_multiset(
        [("valid_severity", 5, 1), ("valid_order_status", 5, 1)]
    )
    null_failures_df = reports.required_column_check(spark, source).filter("NOT passed")
    assert null_failures_df.collect() == [("service_incident", "severity", 6, 1, False)]
    assert to_multiset(
        reports.key_uniqueness_check(spark, source).filter("NOT passed")
    ) == to_multiset(
        [(INCIDENTS.log.name, 7, 6, 1, False), (BRIDGE.name, 3, 2, 1, False)]
    )
    orphans_df = reports.orphan_keys(spark, source).drop("child_table", "child_column")
    assert to_multiset(orphans_df) == to_multiset([("nobody", 1), ("TECH-999", 2)])
    healthy_df = reports.table_health(spark, source).filter("healthy")[
        "table_name", "row_count"
    ]
    assert dict(healthy_df.collect()) == dict(
        customer_account=5, service_incident=6, service_order=6, field_technician=7
    )


def test_schema_drift_distinguishes_types_and_case_and_skips_malformed_files(
    spark, deliver
):
    # All three files are synthetic; the second is deliberately truncated.
    bodies = [
        '[{"order_id": "1", "Market": [1]}, {"order_id": 2, "market": null}]',
        '[{"order_id": "3"',
        '[{"order_id": "4"}, {"order_id": "4"}]',
    ]
    rows = [
        dict(file_id=n, entity="service_orders", body=body)
        for n, body in enumerate(bodies)
    ]
    assert to_multiset(
        reports.export_schema_drift(spark, deliver({EXPORT_FILES: rows}))
    ) == to_multiset(
        [
            ("service_orders", "order_id", "string", 3, 2, True),
            ("service_orders", "order_id", "number", 1, 1, True),
            ("service_orders", "Market", "array", 1, 1, False),
        ]
    )


def test_change_feed_distinguishes_empty_from_null_and_ignores_redelivery(
    spark, deliver
):
    changes = dict(closed={"status": "CLOSED"}, noted={"ops_notes": ""}, resent={})
    rows = [*map(incident, changes), incident("new", landed_at=NOON)]
    rows += [
        incident(incident_id, landed_at=NOON, **fields)
        for incident_id, fields in changes.items()
    ]
    feed_df = jobs.incident_change_feed(
        spark, deliver({INCIDENTS.log: rows}), since=NOON
    )
    assert to_multiset(
        feed_df["change_type", "incident_id", "status", "ops_notes"]
    ) == to_multiset(
        [
            ("insert", "new", "OPEN", None),
            ("delete", "closed", "OPEN", None),
            ("update_before", "noted", "OPEN", None),
            ("update_after", "noted", "OPEN", ""),
        ]
    )
