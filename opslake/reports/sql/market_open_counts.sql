SELECT market, count(*) AS open_count, count(*) FILTER (severity = 'P1') AS p1_count
FROM live
WHERE status IN (FROM open_statuses)
GROUP BY ALL
