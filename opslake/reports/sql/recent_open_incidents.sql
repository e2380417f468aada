SELECT row_number() OVER (ORDER BY opened_at DESC NULLS LAST, incident_id NULLS FIRST)::INT
        AS position,
    incident_id, title, severity, market, status AS incident_status, opened_at
FROM live
WHERE status IN (FROM open_statuses)
QUALIFY position <= 10
