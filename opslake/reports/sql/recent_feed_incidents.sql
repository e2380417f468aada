SELECT row_number() OVER (ORDER BY opened_at DESC NULLS LAST, incident_id)::INT AS position,
    incident_id, title, severity, market, status, opened_at, updated_at
FROM live
WHERE incident_id[:5] IN ('INC-L', 'INC-S')
QUALIFY position <= 15
