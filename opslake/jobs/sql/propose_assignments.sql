FROM bridge_incident_technician
UNION ALL
SELECT incident_id, technician_id, 'PROPOSED', requested_at,
    coalesce(requested_by, 'incident_triage')
FROM requests ANTI JOIN bridge_incident_technician USING (incident_id, technician_id)
WHERE approved IS NULL AND incident_id <> '' AND technician_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY incident_id, technician_id ORDER BY requested_at, request_id) = 1
