SELECT service_type, count(*) AS incident_count
FROM mirrored
WHERE status IN (FROM open_statuses)
GROUP BY ALL
