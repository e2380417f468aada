SELECT market, status, skill_level, count(*) AS technician_count,
    count(DISTINCT [technician_id]) AS distinct_technicians,
    count(DISTINCT incident_id) AS active_assignments
FROM technicians LEFT JOIN active USING (technician_id)
GROUP BY ALL
