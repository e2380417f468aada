SELECT row_number() OVER (ORDER BY opened_at DESC NULLS LAST, incident_id NULLS FIRST) AS position,
    incident_id, title, severity, status, market, updated_at
FROM incidents
WHERE status IN (FROM open_statuses)
