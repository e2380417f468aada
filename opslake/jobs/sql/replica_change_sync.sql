WITH wanted AS (
    SELECT incident_id, status, assigned_technician_id, ops_notes, updated_at
    FROM incidents
    WHERE incident_id IS NOT NULL
),
held AS (
    SELECT * EXCLUDE (updated_by) FROM service_incident_ops
)
SELECT coalesce(wanted.incident_id, held.incident_id) AS incident_id,
    CASE
        WHEN held.incident_id IS NULL THEN 'insert'
        WHEN wanted.incident_id IS NULL THEN 'delete'
        WHEN wanted IS DISTINCT FROM held THEN 'update'
        ELSE 'none'
    END AS change_type,
    wanted.* EXCLUDE (incident_id)
FROM wanted FULL JOIN held ON wanted.incident_id = held.incident_id
