WITH old_incidents AS (
    SELECT DISTINCT ON (incident_id) * FROM incident_versions
    WHERE landed_at < DATE '2025-04-21' ORDER BY updated_at DESC, seq DESC
),
old_orders AS (
    SELECT DISTINCT ON (order_id) * FROM order_versions
    WHERE landed_at < DATE '2025-04-21' ORDER BY updated_at DESC, seq DESC
),
old_technicians AS (
    SELECT DISTINCT ON (technician_id) * FROM technician_versions
    WHERE landed_at < DATE '2025-04-21' ORDER BY updated_at DESC, seq DESC
)
SELECT 'total_open_incidents' AS metric,
    (SELECT count(*) FROM old_incidents WHERE status IN (FROM open_statuses)) AS before_value,
    (SELECT count(*) FROM incidents WHERE status IN (FROM open_statuses)) AS after_value
UNION ALL
SELECT 'open_p1_incidents',
    (SELECT count(*) FROM old_incidents WHERE status IN (FROM open_statuses) AND severity = 'P1'),
    (SELECT count(*) FROM incidents WHERE status IN (FROM open_statuses) AND severity = 'P1')
UNION ALL
SELECT 'orders_in_provisioning',
    (SELECT count(*) FROM old_orders WHERE status = 'PROVISIONING'),
    (SELECT count(*) FROM service_orders WHERE status = 'PROVISIONING')
UNION ALL
SELECT 'available_technicians',
    (SELECT count(*) FROM old_technicians WHERE status = 'AVAILABLE'),
    (SELECT count(*) FROM technicians WHERE status = 'AVAILABLE')
