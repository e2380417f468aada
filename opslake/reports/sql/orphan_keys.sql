WITH links (child_table, child_column, value, parent) AS (
    SELECT 'service_incident', 'customer_account_id',
        child.customer_account_id, parent.account_id
    FROM incidents AS child
    LEFT JOIN accounts AS parent ON child.customer_account_id = parent.account_id
    UNION ALL
    SELECT 'service_order', 'customer_account_id',
        child.customer_account_id, parent.account_id
    FROM service_orders AS child
    LEFT JOIN accounts AS parent ON child.customer_account_id = parent.account_id
    UNION ALL
    SELECT 'bridge_incident_technician', 'incident_id',
        child.incident_id, parent.incident_id
    FROM bridge_incident_technician AS child
    LEFT JOIN incidents AS parent ON child.incident_id = parent.incident_id
    UNION ALL
    SELECT 'bridge_incident_technician', 'technician_id',
        child.technician_id, parent.technician_id
    FROM bridge_incident_technician AS child
    LEFT JOIN technicians AS parent ON child.technician_id = parent.technician_id
    UNION ALL
    SELECT 'service_incident_ops', 'incident_id',
        child.incident_id, parent.incident_id
    FROM service_incident_ops AS child
    LEFT JOIN incidents AS parent ON child.incident_id = parent.incident_id
)
SELECT child_table, child_column, value, count(*) AS child_rows
FROM links
WHERE value IS NOT NULL AND parent IS NULL
GROUP BY ALL
