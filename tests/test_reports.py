"""Report tests against manually calculated results: a clean dataset first, then each rule."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from opslake import jobs, reports
from opslake.schema import (
    ACCOUNTS,
    BRIDGE,
    DISPATCH_REQUESTS,
    INCIDENTS,
    MIRROR,
    ORDERS,
    TECHNICIANS,
    TRIAGE_CALLS,
    WRITEBACK,
)
from tests import small_carrier
from tests.small_carrier import (
    NOON,
    make_account,
    make_assignment,
    at,
    make_call,
    incident,
    make_order,
    overlay,
    make_request,
    make_technician,
)
from tests.support import to_multiset, collect_by_position

EXPECTED_ROWS = {
    reports.executive_summary: [(5, 2, 3, 5)],
    reports.incident_mttr: [
        ("DALLAS", "FIBER", 5.0, 1),
        ("DALLAS", "WIRELESS", 21.0, 1),
        ("ATLANTA", "ENTERPRISE", 5.5, 2),
        ("CHICAGO", "BROADBAND", 4.0, 1),
    ],
    reports.order_fulfillment_sla: [
        ("DALLAS", "FIBER", "PROVISIONING", 2, 2),
        ("ATLANTA", "ENTERPRISE", "ACTIVE", 1, 0),
        ("ATLANTA", "ENTERPRISE", "PROVISIONING", 1, 1),
        ("CHICAGO", "BROADBAND", "PENDING", 1, 1),
    ],
    reports.technician_availability: [
        ("DALLAS", 2, 1),
        ("CHICAGO", 2, 0),
        ("ATLANTA", 1, 1),
    ],
    reports.daily_incident_trend: [(date(2026, 6, 4), 1), (date(2026, 6, 5), 4)],
    reports.status_mix: [("OPEN", 3), ("IN_PROGRESS", 1), ("DISPATCHED", 1)],
    reports.market_health: [
        ("DALLAS", 2, 1, 2, 2),
        ("ATLANTA", 2, 1, 1, 1),
        ("CHICAGO", 1, 0, 0, 2),
    ],
    reports.allocate_technicians: [
        ("INC-9001", "DALLAS", "P1", "TECH-202"),
        ("INC-9002", "DALLAS", "P3", "TECH-203"),
        ("INC-9004", "CHICAGO", "P4", "TECH-402"),
        ("INC-9005", "ATLANTA", "P1", "TECH-302"),
    ],
}


@pytest.mark.parametrize("report", EXPECTED_ROWS)
def test_report_returns_expected_rows_for_small_carrier(spark, carrier, report):
    assert to_multiset(report(spark, carrier, as_of=NOON)) == to_multiset(
        EXPECTED_ROWS[report]
    )


def test_triage_queue_sorts_by_severity_then_age_and_filters_case_insensitively(
    spark, carrier
):
    def get_queue_ids(**filters) -> list:
        return collect_by_position(
            reports.triage_queue(spark, carrier, **filters), "incident_id"
        )

    assert get_queue_ids() == [
        "INC-9001",
        "INC-9005",
        "INC-9003",
        "INC-9002",
        "INC-9004",
    ]
    assert get_queue_ids(market="dallas", severity="p3") == ["INC-9002"]
    assert get_queue_ids(statuses=["Dispatched"]) == ["INC-9003"]


def test_triage_queue_applies_filters_before_limit(spark, deliver):
    closed_incidents = [
        incident(f"C{number}", status="CLOSED") for number in range(200)
    ]
    source = deliver(
        {
            INCIDENTS.log: [*closed_incidents, incident("open", severity="P2")],
            ACCOUNTS.log: [make_account("ACC-1001")],
            TECHNICIANS.log: [],
        }
    )
    assert collect_by_position(reports.triage_queue(spark, source), "incident_id") == [
        "open"
    ]


def test_validate_dispatch_warns_on_busy_technician_and_rejects_market_mismatch(
    spark, deliver
):
    tech_ids = ["TECH-202", " TECH-201 ", "TECH-302", "TECH-999", " "]
    requests = [
        make_request(number, "INC-9001", tech_id)
        for number, tech_id in enumerate(tech_ids)
    ]
    source = deliver({**small_carrier.tables(), DISPATCH_REQUESTS: requests * 2})
    verdicts = reports.validate_dispatch(spark, source).orderBy("request_id").collect()
    assert [(row.verdict, row.warning) for row in verdicts] == [
        ("accepted", False),
        ("accepted", True),
        ("market_mismatch", False),
        ("unknown_technician", False),
        ("missing_id", False),
    ]


def test_conform_keeps_latest_version_and_defaults_null_timestamp_to_as_of(
    spark, deliver
):
    versions = [
        make_account("late", tier="new", updated_at=at("06-02 00:00")),
        make_account("late", tier="old", updated_at=at("06-01 00:00")),
        make_account("tied", tier="first"),
        make_account("tied", tier="second"),
        make_account("undated", tier="undated", updated_at=None),
        make_account("undated", tier="dated"),
    ]
    latest_df = reports.conform_accounts(
        spark, deliver({ACCOUNTS.log: versions}), as_of=NOON
    )
    assert to_multiset(latest_df.select("tier", "updated_at")) == to_multiset(
        [("NEW", at("06-02 00:00")), ("SECOND", at("06-05 08:00")), ("UNDATED", NOON)]
    )


def test_conform_trims_only_spaces_from_names_and_does_not_trim_codes(spark, deliver):
    source = deliver(
        {ACCOUNTS.log: [make_account(None, " straße ", account_name=" \tZoë\xa0 ")]}
    )
    assert reports.conform_accounts(spark, source).first()[:3] == (
        None,
        "\tZoë\xa0",
        " STRASSE ",
    )


def test_stale_writeback_reopens_incident_in_console_but_not_in_metrics(spark, deliver):
    source = deliver(
        {
            INCIDENTS.log: [incident("I", status="RESOLVED", ops_notes="own")],
            MIRROR: [overlay("I", "CLOSED", ops_notes="")],
            WRITEBACK: [overlay("I", "OPEN"), overlay("unknown", "OPEN")],
            ORDERS.log: [],
            TECHNICIANS.log: [],
        }
    )
    assert reports.executive_summary(spark, source).first().total_open_incidents == 0
    assert reports.live_kpis(spark, source).first().total_open_incidents == 1
    assert reports.effective_incident_state(spark, source).collect() == [
        ("I", "OPEN", "", "writeback")
    ]
    assert reports.market_health(spark, source).collect() == [("DALLAS", 0, 1, 0, 0)]


def test_dispatch_board_has_one_row_per_active_assignment_and_requires_account(
    spark, deliver
):
    source = deliver(
        {
            ACCOUNTS.log: [make_account("ACC-1001"), make_account(None)],
            INCIDENTS.log: [
                incident("orphan", "ACC-X"),
                incident("ownerless", None),
                incident("shared"),
                incident("cancelled", assigned_technician_id="T"),
            ],
            TECHNICIANS.log: [make_technician("T")],
            BRIDGE: [
                make_assignment("shared", "T"),
                make_assignment("shared", "stranger", "PROPOSED"),
                make_assignment("orphan", "T"),
                make_assignment("cancelled", "T", "CANCELLED"),
            ],
        }
    )
    board_df = reports.dispatch_board(spark, source)
    assert to_multiset(
        board_df.select("incident_id", "technician_id", "assignment_status")
    ) == to_multiset(
        [
            ("shared", "T", "CONFIRMED"),
            ("shared", None, "PROPOSED"),
            ("cancelled", None, None),
        ]
    )
    assert reports.technician_utilization(spark, source).first()[3:] == (2, 1, 2)


def test_mttr_truncates_to_whole_hours_and_window_starts_at_midnight_30_days_ago(
    spark, deliver
):
    intervals = {
        "cut": ("06-01 00:50", "06-01 02:10"),
        "negative": ("06-01 02:10", "06-01 00:50"),
        "first": ("05-06 00:00", "05-06 03:00"),
        "too old": ("05-05 23:59", "05-06 03:00"),
    }
    incidents = [
        incident(name, market=name, opened_at=at(opened), resolved_at=at(resolved))
        for name, (opened, resolved) in intervals.items()
    ]
    mttr_df = reports.incident_mttr(
        spark, deliver({INCIDENTS.log: incidents}), as_of=NOON
    )
    hours_by_market = dict(mttr_df.select("market", "avg_hours_to_resolve").collect())
    assert hours_by_market == {"CUT": 1, "NEGATIVE": -1, "FIRST": 3}


def test_daily_backlog_forward_fills_and_is_empty_as_of_january_first(spark, deliver):
    versions = [
        incident("I", updated_at=datetime(2025, 12, 30)),
        incident("I", status="CLOSED", updated_at=at("01-03 00:00")),
    ]
    source = deliver({INCIDENTS.log: versions})
    assert to_multiset(
        reports.daily_open_backlog(spark, source, as_of=NOON)
    ) == to_multiset([(date(2026, 1, day), "DALLAS", 1, 1) for day in (1, 2)])
    assert (
        reports.daily_open_backlog(spark, source, as_of=at("01-01 12:00")).collect()
        == []
    )


def test_order_on_track_count_depends_only_on_promised_date(spark, deliver):
    orders = [
        make_order("today", "PENDING", promised_date=NOON.date()),
        make_order("undated", "ACTIVE", promised_date=None),
        make_order("cancelled", "CANCELLED"),
    ]
    sla_df = reports.order_fulfillment_sla(
        spark, deliver({ORDERS.log: orders}), as_of=NOON
    )
    on_track_counts = dict(sla_df.select("status", "on_track_count").collect())
    assert on_track_counts == {"PENDING": 1, "ACTIVE": 0, "CANCELLED": 1}


def test_keyword_search_is_literal_and_skill_filter_is_case_insensitive(spark, deliver):
    deliver(small_carrier.tables())
    source = deliver(
        {
            INCIDENTS.log: [
                incident("percent", title="Down 50%"),
                incident("no", title="500 ms"),
            ],
            TRIAGE_CALLS: [
                make_call(1, "search_incidents", keyword="N 50%"),
                make_call(2, "recommend_technician", market=" dallas "),
                make_call(
                    3, "recommend_technician", market="chicago", min_skill_level="l2"
                ),
            ],
        }
    )
    assert collect_by_position(jobs.search_incidents(spark, source), "incident_id") == [
        "percent"
    ]
    recommendations_df = jobs.recommend_technicians(spark, source)[
        "call_id", "position", "technician_id"
    ]
    assert to_multiset(recommendations_df) == to_multiset(
        [(2, 1, "TECH-202"), (2, 2, "TECH-203"), (3, 1, "TECH-402")]
    )


def test_recommendations_respect_limit_and_min_skill(spark, carrier):
    recommendations_df = reports.recommend_for_incidents(
        spark, carrier, limit=2, min_skill="l2"
    )
    technicians_df = recommendations_df.filter(
        "incident_id IN ('INC-9001', 'INC-9004')"
    ).select("technician_id")
    assert to_multiset(technicians_df) == to_multiset(
        [("TECH-202",), ("TECH-203",), ("TECH-402",)]
    )


@pytest.mark.parametrize(("limit", "rows"), [(0, 1), (500, 100)])
def test_history_limit_is_clamped(spark, deliver, limit, rows):
    source = deliver({MIRROR: [overlay(f"I{number}", "OPEN") for number in range(120)]})
    assert reports.merged_ops_history(spark, source, limit=limit).count() == rows


def test_metrics_are_sorted_and_registered_as_views(spark, odd):
    counts = [
        row.open_incidents
        for row in reports.open_incidents_by_market(spark, odd).collect()
    ]
    assert counts == sorted(counts, reverse=True)
    total_df = spark.sql(
        "SELECT sum(open_incidents) FROM metric_open_incidents_by_market"
    )
    assert total_df.first()[0] == sum(counts)


def test_sql_query_reads_board_and_metric_views_together(spark, carrier):
    query = """
        WITH totals AS (SELECT open_p1_incidents FROM metric_executive_summary)
        SELECT incident_id, (SELECT * FROM totals) FROM Dispatch_Board
        WHERE market = :market ORDER BY incident_id DESC;
    """
    result_df = reports.sql_query(
        spark, carrier, text=query, parameters={"market": "DALLAS"}, max_rows=1
    )
    assert result_df.collect() == [("INC-9002", 2)]


def test_sql_parameters_are_bound_as_literals(spark, carrier):
    assert reports.sql_open_count(spark, carrier, market="dallas").first() == (
        "DALLAS",
        "P1",
        1,
    )
    # Simulate a SQL injection attempt.
    assert (
        reports.sql_open_count(spark, carrier, market="x' OR '1'='1").first().open_count
        == 0
    )


def test_sql_query_rejects_write_statements(spark, carrier, tmp_path):
    output_dir = tmp_path / "stolen"
    for statement in (
        "DROP VIEW x",
        f"INSERT OVERWRITE DIRECTORY '{output_dir}' USING csv SELECT 1",
    ):
        with pytest.raises(AnalysisException):
            reports.sql_query(spark, carrier, text=statement)
    assert not output_dir.exists()
