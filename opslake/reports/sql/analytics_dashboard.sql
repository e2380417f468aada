SELECT 'order_status' AS panel, status AS label, count(*) AS item_count, NULL AS second_count
FROM service_orders GROUP BY status
UNION ALL
SELECT 'service_mix', service_type, count(*), NULL
FROM mirrored WHERE status IN (FROM open_statuses) GROUP BY service_type
UNION ALL
SELECT 'status_mix', status, count(*), NULL
FROM mirrored WHERE status IN (FROM open_statuses) OR status = 'RESOLVED' GROUP BY status
UNION ALL
SELECT 'technicians', market,
    count(*) FILTER (status = 'AVAILABLE'), count(*) FILTER (status IS DISTINCT FROM 'AVAILABLE')
FROM technicians LEFT JOIN active USING (technician_id) WHERE market <> '' GROUP BY market
