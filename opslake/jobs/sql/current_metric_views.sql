WITH moments (is_after, cutoff) AS (
    VALUES (false, TIMESTAMP '2025-04-21'), (true, TIMESTAMP 'infinity')
),
incidents_then AS (
    SELECT DISTINCT ON (is_after, incident_id) * FROM moments, incident_versions
    WHERE landed_at < cutoff ORDER BY updated_at DESC, seq DESC
),
orders_then AS (
    SELECT DISTINCT ON (is_after, order_id) * FROM moments, order_versions
    WHERE landed_at < cutoff ORDER BY updated_at DESC, seq DESC
),
technicians_then AS (
    SELECT DISTINCT ON (is_after, technician_id) * FROM moments, technician_versions
    WHERE landed_at < cutoff ORDER BY updated_at DESC, seq DESC
),
view_rows (view_name, is_after, counted) AS (
    SELECT 'open_incidents_by_market', is_after, count(*) FROM incidents_then
    WHERE status IN (FROM open_statuses) GROUP BY is_after, market, severity
    UNION ALL
    SELECT 'incident_mttr', is_after, count(*) FROM incidents_then
    WHERE opened_at >= DATE '2025-03-25' GROUP BY is_after, market, service_type
    UNION ALL
    SELECT 'order_fulfillment_sla', is_after, count(*) FROM orders_then
    GROUP BY is_after, market, service_type, status
    UNION ALL
    SELECT 'technician_utilization', is_after, count(*)
    FROM technicians_then LEFT JOIN active USING (technician_id)
    GROUP BY is_after, market, status, skill_level
    UNION ALL
    SELECT 'executive_summary', is_after, count(*) FILTER (status IN (FROM open_statuses))
    FROM moments LEFT JOIN incidents_then USING (is_after) GROUP BY is_after
),
views (view_name) AS (
    VALUES ('open_incidents_by_market'), ('incident_mttr'), ('order_fulfillment_sla'),
        ('technician_utilization'), ('executive_summary')
)
SELECT view_name,
    count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    coalesce(sum(counted) FILTER (NOT is_after), 0)::BIGINT AS total_before,
    coalesce(sum(counted) FILTER (is_after), 0)::BIGINT AS total_after
FROM views LEFT JOIN view_rows USING (view_name)
GROUP BY view_name
