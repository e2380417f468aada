SELECT edit_id, incidents.* REPLACE (
    edits.status AS status,
    NULL::TIMESTAMP AS resolved_at,
    coalesce(assigned_technician_id, technician_id) AS assigned_technician_id,
    edits.ops_notes AS ops_notes,
    edited_at AS updated_at)
FROM edits JOIN incidents ON edits.incident_id = incidents.incident_id
WHERE incidents.status IN ('OPEN', 'IN_PROGRESS')
