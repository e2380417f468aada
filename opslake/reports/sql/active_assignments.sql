SELECT incident_id, technician_id, assignment_status, assigned_at, technician_name,
    status AS technician_status
FROM active LEFT JOIN technicians USING (technician_id)
