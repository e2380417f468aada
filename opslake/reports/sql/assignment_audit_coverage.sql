WITH assignments AS (
    SELECT DISTINCT assigned_by, incident_id, technician_id, EXISTS (
        FROM agent_audit_log
        WHERE tool_name = 'assign_technician'
            AND query_text = 'incident_id=' || incident_id || ', technician_id=' || technician_id
    ) AS logged
    FROM bridge_incident_technician
    WHERE assignment_status = 'CONFIRMED'
)
SELECT assigned_by, count(*) AS confirmed, count(*) FILTER (logged) AS audited,
    count(*) FILTER (NOT logged) AS unaudited
FROM assignments
GROUP BY ALL
