SELECT *, false AS inserted FROM service_incident_ops
UNION ALL
SELECT incident_id, status, assigned_technician_id, ops_notes, updated_at, 'batch_refresh', true
FROM incidents ANTI JOIN service_incident_ops USING (incident_id)
WHERE incident_id IS NOT NULL
