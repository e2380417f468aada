SELECT date_trunc('hour', opened_at) AS hour_start, upper(market) AS market,
    count(DISTINCT incident_id) AS incidents,
    count(DISTINCT incident_id) FILTER (upper(severity) = 'P1') AS p1_incidents
FROM raw_service_incidents
WHERE incident_id IS NOT NULL AND opened_at IS NOT NULL
GROUP BY ALL
