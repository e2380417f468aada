WITH key_values (table_name, holders) AS (
    SELECT 'raw_customer_accounts', count(*)
    FROM raw_customer_accounts GROUP BY account_id
    UNION ALL
    SELECT 'raw_service_incidents', count(*)
    FROM raw_service_incidents GROUP BY incident_id
    UNION ALL
    SELECT 'raw_service_orders', count(*)
    FROM raw_service_orders GROUP BY order_id
    UNION ALL
    SELECT 'raw_field_technicians', count(*)
    FROM raw_field_technicians GROUP BY technician_id
    UNION ALL
    SELECT 'bridge_incident_technician', count(*)
    FROM bridge_incident_technician GROUP BY incident_id, technician_id
    UNION ALL
    SELECT 'service_incident_ops', count(*)
    FROM service_incident_ops GROUP BY incident_id
    UNION ALL
    SELECT 'service_incident_ops_writeback', count(*)
    FROM service_incident_ops_writeback GROUP BY incident_id
    UNION ALL
    SELECT 'agent_audit_log', count(*)
    FROM agent_audit_log GROUP BY audit_id
)
SELECT table_name, sum(holders)::BIGINT AS row_count, count(*) AS distinct_keys,
    count(*) FILTER (holders > 1) AS duplicated_keys, max(holders) = 1 AS passed
FROM key_values
GROUP BY ALL
