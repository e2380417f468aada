SELECT row_number() OVER (
        ORDER BY urgency, opened_at NULLS FIRST, incident_id NULLS FIRST, technician_id NULLS FIRST
    )::INT AS position,
    incident_id, title, severity, status AS incident_status, ops_notes, live.market, service_type,
    opened_at, account_name, technician_name
FROM live JOIN accounts ON customer_account_id = account_id LEFT JOIN crews USING (incident_id)
WHERE status IN (FROM open_statuses)
QUALIFY position <= 100
