SELECT severity, market, count(*) AS open_incidents,
    sum(count(*)) OVER (PARTITION BY severity)::BIGINT AS severity_total
FROM mirrored
WHERE status IN (FROM open_statuses)
GROUP BY severity, market
QUALIFY rank() OVER (PARTITION BY severity ORDER BY count(*) DESC) = 1
