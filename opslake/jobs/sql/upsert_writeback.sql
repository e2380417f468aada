FROM service_incident_ops_writeback ANTI JOIN edits USING (incident_id)
UNION ALL
SELECT incident_id, upper(status), ops_notes, edited_at, coalesce(edited_by, 'ops_console')
FROM edits
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY edited_at DESC, edit_id DESC) = 1
