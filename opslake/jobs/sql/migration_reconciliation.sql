WITH entities (entity, id_field) AS (
    VALUES ('customer_accounts', 'account_id'), ('service_incidents', 'incident_id'),
        ('service_orders', 'order_id'), ('field_technicians', 'technician_id')
),
theirs AS (
    SELECT DISTINCT ON (entity, row_id) entity, record ->> id_field AS row_id, record
    FROM exported JOIN entities USING (entity)
    ORDER BY coalesce(try_cast(record ->> 'updated_at' AS TIMESTAMP), (FROM settings)) DESC,
        file_id DESC, place DESC
),
ours (entity, row_id, held) AS (
    SELECT 'customer_accounts', account_id, to_json(accounts) FROM accounts
    UNION ALL SELECT 'service_incidents', incident_id, to_json(incidents) FROM incidents
    UNION ALL SELECT 'service_orders', order_id, to_json(service_orders) FROM service_orders
    UNION ALL SELECT 'field_technicians', technician_id, to_json(technicians) FROM technicians
),
fields AS (
    SELECT entity, row_id, record, held, unnest(json_keys(held)) AS field
    FROM theirs JOIN ours USING (entity, row_id)
),
differences AS (
    SELECT entity, row_id, string_agg(field, ',' ORDER BY field) AS differing_columns
    FROM (SELECT *, record ->> field AS given FROM fields)
    WHERE field <> 'updated_at' AND (held ->> field) IS DISTINCT FROM CASE
        WHEN field IN ('opened_at', 'resolved_at') THEN try_cast(given AS TIMESTAMP)::VARCHAR
        WHEN field = 'promised_date' THEN try_cast(given AS DATE)::VARCHAR
        WHEN field IN ('account_name', 'technician_name', 'title') THEN trim(given, ' ')
        WHEN field IN ('market', 'tier', 'severity', 'status', 'service_type', 'skill_level')
            THEN upper(given)
        ELSE given END
    GROUP BY ALL
)
SELECT entity, row_id,
    CASE WHEN held IS NULL THEN 'only_export' WHEN record IS NULL THEN 'only_lake'
        WHEN differing_columns IS NULL THEN 'equal' ELSE 'different' END AS outcome,
    differing_columns
FROM theirs FULL JOIN ours USING (entity, row_id) LEFT JOIN differences USING (entity, row_id)
WHERE row_id IS NOT NULL
