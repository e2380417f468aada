SELECT row_number() OVER (ORDER BY opened_at DESC NULLS LAST, incident_id NULLS FIRST)::INT
        AS position,
    incident_id, title, severity, incident_status, market, opened_at, ops_notes
FROM board
WHERE incident_status IN (FROM open_statuses)
QUALIFY position <= 20
