SELECT status, count(*) AS incident_count
FROM mirrored
WHERE status IN (FROM open_statuses) OR status = 'RESOLVED'
GROUP BY ALL
