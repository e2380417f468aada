SELECT row_number() OVER (ORDER BY updated_at DESC, incident_id, store)::INT AS position, *
FROM (
    SELECT 'mirror' AS store, * EXCLUDE (assigned_technician_id) FROM service_incident_ops
    UNION ALL
    SELECT 'writeback', * FROM service_incident_ops_writeback
)
QUALIFY position <= 25
