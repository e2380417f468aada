SELECT incident_id,
    upper(coalesce(nullif(mirror.status, ''), nullif(incidents.status, ''), 'OPEN')) AS status,
    coalesce(mirror.ops_notes, incidents.ops_notes) AS ops_notes,
    'store' AS read_path
FROM incidents LEFT JOIN service_incident_ops AS mirror USING (incident_id)
