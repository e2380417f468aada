SELECT request_id, live.incident_id, title, severity, live.status AS incident_status,
    live.market AS incident_market, service_type, technicians.technician_id, technician_name,
    technicians.market AS technician_market, skill_level, technicians.status AS technician_status
FROM requests
LEFT JOIN live ON requests.incident_id = live.incident_id
LEFT JOIN technicians ON requests.technician_id = technicians.technician_id
