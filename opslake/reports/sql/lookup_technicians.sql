SELECT technician_id, technician_name, market AS technician_market, skill_level,
    status AS technician_status
FROM technicians SEMI JOIN requests USING (technician_id)
