WITH edited AS (
    FROM service_incident_ops
    WHERE updated_by IS NULL OR updated_by NOT IN ('nightly_sync', 'batch_refresh')
)
SELECT edited.*, if(incidents.incident_id IS NULL, 'insert', 'update') AS change_type
FROM edited LEFT JOIN incidents ON edited.incident_id = incidents.incident_id
UNION ALL
SELECT incident_id, status, assigned_technician_id, ops_notes, updated_at, 'batch_refresh', 'none'
FROM incidents ANTI JOIN edited USING (incident_id)
WHERE incident_id IS NOT NULL
