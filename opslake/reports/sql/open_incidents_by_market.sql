SELECT market, severity, count(*) AS open_incidents, min(opened_at) AS oldest_opened_at
FROM mirrored
WHERE status IN (FROM open_statuses)
GROUP BY ALL
