WITH sizes (table_name, row_count, newest_at) AS (
    SELECT 'customer_account', count(*), max(updated_at)
    FROM accounts
    UNION ALL
    SELECT 'service_incident', count(*), max(updated_at)
    FROM incidents
    UNION ALL
    SELECT 'service_order', count(*), max(updated_at)
    FROM service_orders
    UNION ALL
    SELECT 'field_technician', count(*), max(updated_at)
    FROM technicians
    UNION ALL
    SELECT 'bridge_incident_technician', count(*), max(assigned_at)
    FROM bridge_incident_technician
    UNION ALL
    SELECT 'service_incident_ops', count(*), max(updated_at)
    FROM service_incident_ops
    UNION ALL
    SELECT 'service_incident_ops_writeback', count(*), max(updated_at)
    FROM service_incident_ops_writeback
    UNION ALL
    SELECT 'agent_audit_log', count(*), max(created_at)
    FROM agent_audit_log
)
SELECT *, row_count >= 5 AS healthy FROM sizes
