SELECT 'markets' AS panel, market AS label, count(*) AS item_count,
    count(*) FILTER (severity = 'P1') AS second_count
FROM live WHERE status IN (FROM open_statuses) GROUP BY market
UNION ALL
SELECT 'severity', severity, count(*), NULL
FROM live WHERE status IN (FROM open_statuses) GROUP BY severity
UNION ALL
SELECT 'orders', market, count(*), NULL
FROM service_orders WHERE status = 'PROVISIONING' GROUP BY market
UNION ALL
SELECT 'technicians', market,
    count(*) FILTER (status = 'AVAILABLE'), count(*) FILTER (status <> 'AVAILABLE')
FROM technicians GROUP BY market
