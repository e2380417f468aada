WITH happenings (incident_id, event_at, place, action, actor, number, record_ref) AS (
    SELECT incident_id, coalesce(updated_at, (FROM settings)), 1, status, NULL, seq, seq::VARCHAR
    FROM raw_service_incidents
    UNION
    SELECT incident_id, edited_at, 2, status, edited_by, edit_id, edit_id::VARCHAR FROM status_edits
    UNION
    SELECT incident_id, assigned_at, 3, assignment_status, assigned_by, NULL, technician_id
    FROM bridge_incident_technician
    UNION
    SELECT split_part(query_text[strpos(query_text, 'incident_id=') + 12:], ',', 1), created_at, 4,
        tool_name, user_id, NULL, audit_id
    FROM agent_audit_log WHERE contains(query_text, 'incident_id=')
)
SELECT incident_id,
    row_number() OVER (
        PARTITION BY incident_id
        ORDER BY event_at, place, number, record_ref, action NULLS FIRST, actor NULLS FIRST
    ) AS position,
    event_at, ['feed', 'edit', 'assignment', 'audit'][place] AS source, action, actor, record_ref
FROM happenings
WHERE incident_id <> ''
