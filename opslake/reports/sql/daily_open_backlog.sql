WITH days AS (
    SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-04-23', INTERVAL 1 DAY))::DATE
        AS day
),
states AS (
    SELECT upper(market) AS market, upper(severity) AS severity, upper(status)
        AS status, updated_at,
        lead(updated_at, 1, TIMESTAMP '9999-01-01')
            OVER (PARTITION BY incident_id ORDER BY updated_at, seq) AS replaced_at
    FROM raw_service_incidents
    WHERE incident_id IS NOT NULL AND updated_at IS NOT NULL
)
SELECT day, market, count(*) AS open_incidents, count(*) FILTER (severity = 'P1') AS open_p1
FROM days JOIN states ON updated_at < day + INTERVAL 1 DAY AND replaced_at >= day + INTERVAL 1 DAY
WHERE status IN (FROM open_statuses)
GROUP BY ALL
