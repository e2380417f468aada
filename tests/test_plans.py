"""Tests for the physical plan properties that let reports scale to large tables."""

import re
from collections import Counter
from unittest import mock

import pytest

from opslake import Lake, jobs, reports
from opslake.clock import AS_OF
from opslake.plans import board
from opslake.runtime.session import configured
from opslake.schema import ACCOUNTS, BRIDGE, INCIDENTS, TECHNICIANS
from tests.small_carrier import make_account, make_assignment, incident, make_technician
from tests.support import assert_matches_sql, physical_plan

INCIDENT_LOG_SCAN = r"FileScan parquet \[incident_id[^\]]*seq"


def final_plan(df) -> str:
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


def test_partial_deduplication_runs_before_single_shuffle(cluster, odd):
    _, pre_shuffle_plan = physical_plan(reports.conform_incidents(cluster, odd)).split(
        "Exchange"
    )
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_overlay_joins_reuse_deduplication_partitioning(cluster, odd):
    plan = physical_plan(reports.effective_incident_state(cluster, odd))
    assert plan.count("Exchange") == plan.count("FileScan") == 3


@pytest.mark.parametrize(
    "report", [reports.live_kpis, reports.triage_queue, reports.incident_mttr]
)
def test_unused_description_column_is_pruned(cluster, odd, report):
    assert "description" not in physical_plan(report(cluster, odd))


@pytest.mark.parametrize(
    "report",
    [
        reports.ops_dashboard,
        reports.analytics_dashboard,
        reports.affected_accounts_estimate,
    ],
)
def test_panels_share_single_incident_log_scan(cluster, odd, report):
    assert len(re.findall(INCIDENT_LOG_SCAN, final_plan(report(cluster, odd)))) == 1


def test_small_batch_semi_join_filters_large_log_before_shuffle(spark, data_dir):
    source = data_dir / "sf0.1"
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        validation_df = reports.validate_dispatch(spark, str(source))
        assert_matches_sql(validation_df, "validate_dispatch", source)
    post_scan_plan = re.split(INCIDENT_LOG_SCAN, final_plan(validation_df))[0]
    assert "LeftSemi" in post_scan_plan.split("Exchange")[-1]


def test_board_distributes_skewed_incident_across_partitions(cluster, deliver):
    ids = range(100)
    source = deliver(
        {
            ACCOUNTS.log: [make_account(f"A{n}") for n in ids],
            INCIDENTS.log: [incident(f"I{n}", f"A{n}") for n in ids],
            TECHNICIANS.log: [make_technician(f"T{n}") for n in ids],
            BRIDGE: [make_assignment("I0", f"T{n}") for n in range(901)],
        }
    )
    rows = (
        reports.dispatch_board(cluster, source)
        .selectExpr("spark_partition_id()", "*")
        .collect()
    )
    assert len(rows) == 1000
    assert max(Counter(row[0] for row in rows).values()) < 300


@pytest.mark.parametrize("report", [reports.triage_queue, reports.recent_board_rows])
def test_limit_is_applied_before_assignment_join(cluster, odd, report):
    with mock.patch.object(
        board, "board_rows", wraps=board.board_rows
    ) as board_rows_spy:
        assert report(cluster, odd, limit=3).count() == 3
    assert board_rows_spy.call_args.args[0].count() == 3


def test_top_n_query_avoids_full_sort(cluster, odd):
    plan = physical_plan(reports.recent_audit(cluster, odd))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "EqualTo(agent_name,incident_triage)" in plan


def test_reports_on_published_lake_use_predicate_pushdown(spark, carrier, target):
    jobs.medallion_refresh(spark, carrier, target)
    plan = physical_plan(reports.provisioning_by_service(spark, target))
    assert "Window" not in plan and "EqualTo(status,PROVISIONING)" in plan


def test_date_filtered_reads_prune_older_data(spark, target):
    lake = Lake(spark, target)
    history_df = spark.range(200_000, numPartitions=1).selectExpr(
        "string(id) AS incident_id",
        f"TIMESTAMP_NTZ '{AS_OF}' - make_dt_interval(id % 100) AS opened_at",
        f"TIMESTAMP_NTZ '{AS_OF}' - make_dt_interval(99 - id div 2000) AS landed_at",
    )
    lake.replace(INCIDENTS.published, history_df)
    lake.replace(INCIDENTS.log, history_df)
    recently_opened_df = reports.incidents_opened_since(spark, target)
    for recent_df in (recently_opened_df, lake.read_since(INCIDENTS.log, AS_OF)):
        assert len(recent_df.collect()) == 2000
        scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() < 50_000
        assert (
            scan.metrics().apply("numFiles").value() == 1 < len(recent_df.inputFiles())
        )
