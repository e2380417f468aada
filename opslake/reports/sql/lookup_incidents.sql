SELECT incident_id, title, severity, status AS incident_status, market AS incident_market,
    service_type
FROM live SEMI JOIN requests USING (incident_id)
