SELECT incident_id, title, severity, status, market, opened_at
FROM incidents
WHERE opened_at BETWEEN TIMESTAMP '2025-04-24 11:00:00' AND (FROM settings)
