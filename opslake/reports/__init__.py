"""Read-only entry points. Each builds a DataFrame from a session and a ``source`` directory.

The source holds landing logs and state tables, or is a lake that a refresh has published to. On a
lake the reports read the published tables and skip deduplicating to the latest version per ID.
"""

from opslake.reports.console import (
    merged_ops_history,
    open_incident_list,
    recent_audit,
    recent_board_rows,
    recent_feed_incidents,
    recent_open_incidents,
    recent_ops_edits,
    technician_roster,
    triage_queue,
)
from opslake.reports.current import (
    active_assignments,
    conform_accounts,
    conform_incidents,
    conform_orders,
    conform_technicians,
    dispatch_board,
    effective_incident_state,
    ops_mirror,
    ops_overlay_read,
)
from opslake.reports.dashboards import (
    analytics_dashboard,
    market_open_counts,
    market_severity_matrix,
    ops_dashboard,
    order_status_totals,
    provisioning_by_market,
    provisioning_by_service,
    service_mix,
    severity_mix,
    severity_totals,
    slowest_mttr,
    status_mix,
    technician_availability,
    technician_status_totals,
)
from opslake.reports.dispatching import (
    allocate_technicians,
    assignment_groups,
    lookup_dispatch_context,
    lookup_incidents,
    lookup_technicians,
    recommend_for_incidents,
    validate_dispatch,
)
from opslake.reports.history import (
    affected_accounts_estimate,
    daily_open_backlog,
    incident_status_history,
    incident_timeline,
    noisy_accounts,
    order_delivery_performance,
    repeat_incident_rate,
    resolution_time_percentiles,
    state_at_assignment,
)
from opslake.reports.metrics import (
    daily_incident_trend,
    executive_summary,
    incident_mttr,
    live_kpis,
    market_health,
    open_incidents_by_market,
    order_fulfillment_sla,
    sql_open_count,
    sql_query,
    technician_utilization,
)
from opslake.reports.outlook import (
    forecast_daily_incidents,
    incident_themes,
    predict_resolution_hours,
    predict_severity,
)
from opslake.reports.quality import (
    assignment_audit_coverage,
    expectations_report,
    export_schema_drift,
    key_uniqueness_check,
    orphan_keys,
    orphan_rate_check,
    required_column_check,
    rule_violations,
    stale_overlay_report,
    table_health,
    writeback_roundtrip,
)
from opslake.reports.questions import (
    account_exposure,
    accounts_with_open_incidents,
    dispatched_with_technicians,
    incidents_opened_since,
    month_resolution_time,
    open_incidents_for_tier,
    order_backlog_ranking,
    technicians_matching,
    top_market_by_severity,
)

__all__ = [
    "account_exposure",
    "accounts_with_open_incidents",
    "active_assignments",
    "affected_accounts_estimate",
    "allocate_technicians",
    "analytics_dashboard",
    "assignment_audit_coverage",
    "assignment_groups",
    "conform_accounts",
    "conform_incidents",
    "conform_orders",
    "conform_technicians",
    "daily_incident_trend",
    "daily_open_backlog",
    "dispatch_board",
    "dispatched_with_technicians",
    "effective_incident_state",
    "executive_summary",
    "expectations_report",
    "export_schema_drift",
    "forecast_daily_incidents",
    "incident_mttr",
    "incident_status_history",
    "incident_themes",
    "incident_timeline",
    "incidents_opened_since",
    "key_uniqueness_check",
    "live_kpis",
    "lookup_dispatch_context",
    "lookup_incidents",
    "lookup_technicians",
    "market_health",
    "market_open_counts",
    "market_severity_matrix",
    "merged_ops_history",
    "month_resolution_time",
    "noisy_accounts",
    "open_incident_list",
    "open_incidents_by_market",
    "open_incidents_for_tier",
    "ops_dashboard",
    "ops_mirror",
    "ops_overlay_read",
    "order_backlog_ranking",
    "order_delivery_performance",
    "order_fulfillment_sla",
    "order_status_totals",
    "orphan_keys",
    "orphan_rate_check",
    "predict_resolution_hours",
    "predict_severity",
    "provisioning_by_market",
    "provisioning_by_service",
    "recent_audit",
    "recent_board_rows",
    "recent_feed_incidents",
    "recent_open_incidents",
    "recent_ops_edits",
    "recommend_for_incidents",
    "repeat_incident_rate",
    "required_column_check",
    "resolution_time_percentiles",
    "rule_violations",
    "service_mix",
    "severity_mix",
    "severity_totals",
    "slowest_mttr",
    "sql_open_count",
    "sql_query",
    "stale_overlay_report",
    "state_at_assignment",
    "status_mix",
    "table_health",
    "technician_availability",
    "technician_roster",
    "technician_status_totals",
    "technician_utilization",
    "technicians_matching",
    "top_market_by_severity",
    "triage_queue",
    "validate_dispatch",
    "writeback_roundtrip",
]
