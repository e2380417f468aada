WITH approved AS (
    FROM valid_requests WHERE approved
),
changes (table_name, existed, marked, applied) AS (
    SELECT 'bridge_incident_technician', assigned_at IS NOT NULL, assignment_status = 'CONFIRMED',
        applied
    FROM bridge_incident_technician
    FULL JOIN (SELECT DISTINCT incident_id, technician_id, true AS applied FROM approved)
        USING (incident_id, technician_id)
    UNION ALL
    SELECT 'service_incident_ops_writeback', status IS NOT NULL, status = 'DISPATCHED', applied
    FROM service_incident_ops_writeback
    FULL JOIN (SELECT DISTINCT incident_id, true AS applied FROM approved) USING (incident_id)
    UNION ALL
    SELECT 'agent_audit_log', true, tool_name = 'assign_technician', false FROM agent_audit_log
    UNION ALL
    SELECT 'agent_audit_log', false, false, unnest([true, false]) FROM approved
),
names (table_name) AS (
    VALUES ('bridge_incident_technician'), ('service_incident_ops_writeback'), ('agent_audit_log')
)
SELECT table_name,
    count(*) FILTER (existed) AS rows_before,
    count(existed) AS rows_after,
    count(*) FILTER (marked) AS dispatch_before,
    count(*) FILTER (marked OR applied) AS dispatch_after
FROM names LEFT JOIN changes USING (table_name)
GROUP BY table_name
