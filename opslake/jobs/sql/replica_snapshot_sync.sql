SELECT incident_id, status, assigned_technician_id, ops_notes, updated_at,
    'batch_refresh' AS updated_by
FROM incidents
WHERE incident_id IS NOT NULL
