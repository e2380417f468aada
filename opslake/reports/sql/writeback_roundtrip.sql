WITH judged AS (
    SELECT edit_id, incident_id, date_sub('second', edited_at, stored.updated_at) AS lag,
        CASE
            WHEN stored.status = upper(edits.status) AND stored.updated_at >= edited_at
                AND stored.ops_notes IS NOT DISTINCT FROM edits.ops_notes THEN 'arrived'
            WHEN stored.updated_at > edited_at THEN 'superseded'
            WHEN lead(edit_id) OVER in_order IS NOT NULL THEN 'superseded'
            WHEN edited_at >= TIMESTAMP '2025-04-24 11:45:00' THEN 'pending'
            ELSE 'overdue'
        END AS outcome
    FROM edits LEFT JOIN service_incident_ops_writeback AS stored USING (incident_id)
    WINDOW in_order AS (PARTITION BY incident_id ORDER BY edited_at, edit_id)
)
SELECT edit_id, incident_id, outcome, CASE WHEN outcome = 'arrived' THEN lag END AS lag_seconds
FROM judged
