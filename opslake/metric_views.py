"""Spark SQL definitions of the five metric views, with placeholders for the table names.

:mod:`opslake.plans.metrics` has the DataFrame equivalents, and the tests check that they match.
"""

from opslake.schema import ACTIVE_ASSIGNMENT_STATUSES, OPEN_STATUSES

_OPEN_INCIDENTS = f"""
    SELECT incident.* FROM {{service_incident}} AS incident
    LEFT JOIN {{service_incident_ops}} AS mirror ON incident.incident_id = mirror.incident_id
    WHERE coalesce(mirror.status, incident.status) IN {OPEN_STATUSES}
"""

OPEN_INCIDENTS_BY_MARKET = f"""
    SELECT market, severity, count(*) AS open_incidents, min(opened_at) AS oldest_opened_at
    FROM ({_OPEN_INCIDENTS})
    GROUP BY market, severity
"""

INCIDENT_MTTR = """
    SELECT market, service_type,
        avg(bigint(coalesce(resolved_at, as_of) - opened_at) div 3600) AS avg_hours_to_resolve,
        count(*) AS incident_count
    FROM (SELECT *, (SELECT as_of FROM {refresh_clock}) AS as_of FROM {service_incident})
    WHERE date(opened_at) >= date_sub(date(as_of), 30)
    GROUP BY market, service_type
"""

ORDER_FULFILLMENT_SLA = """
    SELECT market, service_type, status, count(*) AS order_count,
        count_if(promised_date >= date(as_of)) AS on_track_count
    FROM (SELECT *, (SELECT as_of FROM {refresh_clock}) AS as_of FROM {service_order})
    GROUP BY market, service_type, status
"""

TECHNICIAN_UTILIZATION = f"""
    SELECT market, status, skill_level, count(*) AS technician_count,
        count(DISTINCT struct(technician.technician_id)) AS distinct_technicians,
        count(DISTINCT incident_id) AS active_assignments
    FROM {{field_technician}} AS technician
    LEFT JOIN {{bridge_incident_technician}} AS link
        ON technician.technician_id = link.technician_id
        AND assignment_status IN {ACTIVE_ASSIGNMENT_STATUSES}
    GROUP BY market, status, skill_level
"""

EXECUTIVE_SUMMARY = f"""
    SELECT *,
        (SELECT count(*) FROM {{service_order}} WHERE status = 'PROVISIONING')
            AS orders_in_provisioning,
        (SELECT count(*) FROM {{field_technician}} WHERE status = 'AVAILABLE')
            AS available_technicians
    FROM (
        SELECT count(*) AS total_open_incidents, count_if(severity = 'P1') AS open_p1_incidents
        FROM ({_OPEN_INCIDENTS})
    )
"""

STATEMENTS = {
    "metric_open_incidents_by_market": OPEN_INCIDENTS_BY_MARKET,
    "metric_incident_mttr": INCIDENT_MTTR,
    "metric_order_fulfillment_sla": ORDER_FULFILLMENT_SLA,
    "metric_technician_utilization": TECHNICIAN_UTILIZATION,
    "metric_executive_summary": EXECUTIVE_SUMMARY,
}
