WITH best AS (
    SELECT DISTINCT ON (market) market, technician_id, technician_name, skill_level
    FROM technicians
    WHERE status = 'AVAILABLE'
    ORDER BY skill_level DESC NULLS LAST, technician_id NULLS FIRST
)
SELECT incident_id, market, severity, technician_id, technician_name, skill_level
FROM live LEFT JOIN best USING (market)
WHERE status IN (FROM open_statuses)
