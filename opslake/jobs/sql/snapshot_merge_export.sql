WITH old_orders AS (
    SELECT DISTINCT ON (order_id) * FROM order_versions
    WHERE landed_at < DATE '2025-04-21' ORDER BY updated_at DESC, seq DESC
),
candidates AS (
    SELECT *, false AS from_update FROM old_orders
    UNION ALL
    SELECT *, true FROM raw_service_orders WHERE landed_at >= DATE '2025-04-21'
)
SELECT DISTINCT ON (order_id) * EXCLUDE (landed_at, seq)
FROM candidates
ORDER BY updated_at DESC NULLS LAST, seq DESC
