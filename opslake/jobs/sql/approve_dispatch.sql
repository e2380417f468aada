WITH per_pair AS (
    SELECT DISTINCT ON (incident_id, technician_id) *
    FROM valid_requests WHERE approved ORDER BY requested_at DESC, request_id DESC
),
per_incident AS (
    SELECT DISTINCT ON (incident_id) * FROM per_pair ORDER BY requested_at DESC, request_id DESC
),
new_bridge AS (
    FROM bridge_incident_technician ANTI JOIN per_pair USING (incident_id, technician_id)
    UNION ALL
    SELECT incident_id, technician_id, 'CONFIRMED', requested_at,
        coalesce(requested_by, 'ops_console')
    FROM per_pair LEFT JOIN bridge_incident_technician USING (incident_id, technician_id)
),
new_writeback AS (
    SELECT incident_id, status AS writeback_status, ops_notes AS writeback_notes
    FROM service_incident_ops_writeback ANTI JOIN per_incident USING (incident_id)
    UNION ALL
    SELECT incident_id, 'DISPATCHED',
        coalesce(nullif(ops_notes, ''), 'Agent dispatch approved — ' || technician_id || ' assigned')
    FROM per_incident
)
SELECT * FROM new_bridge LEFT JOIN new_writeback USING (incident_id)
