SELECT severity, count(*) AS incident_count
FROM live
WHERE status IN (FROM open_statuses)
GROUP BY ALL
