WITH naming AS (
    SELECT DISTINCT ON (incident_id) incident_id, technician_id, edited_at, edited_by
    FROM status_edits
    WHERE technician_id IS NOT NULL
    ORDER BY edited_at DESC, edit_id DESC
)
SELECT *, false AS matched FROM service_incident_ops ANTI JOIN naming USING (incident_id)
UNION ALL
SELECT incident_id, status, technician_id, ops_notes, edited_at, edited_by, true
FROM service_incident_ops JOIN naming USING (incident_id)
