SELECT opened_at::DATE AS day, count(*) AS incident_count
FROM incidents
WHERE opened_at >= DATE '2025-04-10'
GROUP BY ALL
