WITH applied AS (
    SELECT incident_id, status, edited_at, edited_by,
        last_value(nullif(ops_notes, '') IGNORE NULLS) OVER in_order AS notes
    FROM edits
    WINDOW in_order AS (PARTITION BY incident_id ORDER BY edited_at, edit_id)
    QUALIFY lead(edit_id) OVER in_order IS NULL
)
FROM service_incident_ops ANTI JOIN edits USING (incident_id)
UNION ALL
SELECT applied.incident_id, applied.status, assigned_technician_id, coalesce(notes, ops_notes),
    edited_at, coalesce(edited_by, 'incident_triage')
FROM applied LEFT JOIN service_incident_ops AS stored ON applied.incident_id = stored.incident_id
WHERE stored.incident_id IS NOT NULL OR notes IS NOT NULL
