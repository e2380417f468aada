SELECT row_number() OVER (ORDER BY updated_at DESC, incident_id)::INT AS position,
    incident_id, status, ops_notes, updated_at, updated_by,
    count(*) OVER () AS store_rows,
    (SELECT count(*) FROM incidents) AS incident_rows
FROM service_incident_ops
QUALIFY position <= 12
