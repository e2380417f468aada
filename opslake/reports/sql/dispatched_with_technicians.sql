SELECT incident_id, title, market, account_name, technician_id, technician_name, assignment_status,
    assigned_at
FROM board
WHERE incident_status = 'DISPATCHED' AND severity = 'P2' AND technician_id IS NOT NULL
