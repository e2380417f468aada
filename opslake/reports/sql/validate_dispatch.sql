SELECT request_id, requests.incident_id, requests.technician_id,
    CASE
        WHEN coalesce(requests.incident_id, '') = '' THEN 'missing_id'
        WHEN coalesce(requests.technician_id, '') = '' THEN 'missing_id'
        WHEN incidents.incident_id IS NULL THEN 'unknown_incident'
        WHEN technicians.technician_id IS NULL THEN 'unknown_technician'
        WHEN incidents.market IS DISTINCT FROM technicians.market THEN 'market_mismatch'
        ELSE 'accepted'
    END AS verdict,
    verdict = 'accepted' AND technicians.status IS DISTINCT FROM 'AVAILABLE' AS warning
FROM requests
LEFT JOIN incidents ON requests.incident_id = incidents.incident_id
LEFT JOIN technicians ON requests.technician_id = technicians.technician_id
