SELECT file_id,
    record ->> 'incident_id' AS incident_id,
    record ->> 'customer_account_id' AS customer_account_id,
    record ->> 'market' AS market,
    record ->> 'severity' AS severity,
    record ->> 'status' AS status,
    record ->> 'title' AS title,
    record ->> 'description' AS description,
    record ->> 'service_type' AS service_type,
    try_cast(record ->> 'opened_at' AS TIMESTAMP) AS opened_at,
    try_cast(record ->> 'resolved_at' AS TIMESTAMP) AS resolved_at,
    record ->> 'assigned_technician_id' AS assigned_technician_id,
    record ->> 'ops_notes' AS ops_notes,
    try_cast(record ->> 'updated_at' AS TIMESTAMP) AS updated_at
FROM exported
WHERE entity = 'service_incidents'
