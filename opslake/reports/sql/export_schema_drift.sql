WITH fields AS (
    SELECT entity, file_id, field.key AS field_name, field.type
    FROM exported, json_each(record) AS field
    WHERE field.type <> 'NULL'
),
declarations (entity, names) AS (
    VALUES
        ('customer_accounts', ['account_id', 'account_name', 'market', 'tier', 'updated_at']),
        ('service_incidents', [
            'incident_id', 'customer_account_id', 'market', 'severity', 'status', 'title',
            'description', 'service_type', 'opened_at', 'resolved_at', 'assigned_technician_id',
            'ops_notes', 'updated_at']),
        ('service_orders', [
            'order_id', 'customer_account_id', 'service_type', 'status', 'market', 'promised_date',
            'updated_at']),
        ('field_technicians', [
            'technician_id', 'technician_name', 'market', 'status', 'skill_level', 'updated_at'])
)
SELECT entity, field_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
        ELSE 'number'
    END AS json_type,
    count(*) AS records,
    count(DISTINCT file_id) AS files,
    coalesce(list_contains(names, field_name), false) AS declared
FROM fields LEFT JOIN declarations USING (entity)
GROUP BY ALL
