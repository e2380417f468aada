SELECT DISTINCT ON (link.incident_id, link.technician_id, assigned_at)
    link.incident_id, link.technician_id, assigned_at, severity,
    incident.status AS incident_status, technician.status AS technician_status, skill_level,
    date_sub('second', opened_at, assigned_at) AS wait_seconds,
    CASE WHEN incident.seq IS NOT NULL AND technician.seq IS NOT NULL
        THEN incident.market IS NOT DISTINCT FROM technician.market END AS same_market
FROM bridge_incident_technician AS link
LEFT JOIN (
    FROM incident_versions SEMI JOIN raw_service_incidents USING (seq, updated_at)
) AS incident ON incident.incident_id = link.incident_id AND incident.updated_at <= assigned_at
LEFT JOIN (
    FROM technician_versions SEMI JOIN raw_field_technicians USING (seq, updated_at)
) AS technician
    ON technician.technician_id = link.technician_id AND technician.updated_at <= assigned_at
ORDER BY incident.updated_at DESC, incident.seq DESC,
    technician.updated_at DESC, technician.seq DESC
