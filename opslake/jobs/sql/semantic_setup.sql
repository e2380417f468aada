WITH versions AS (
    SELECT entity, file_id, place,
        record ->> (CASE entity
            WHEN 'customer_accounts' THEN 'account_id'
            WHEN 'service_incidents' THEN 'incident_id'
            WHEN 'service_orders' THEN 'order_id'
            ELSE 'technician_id'
        END) AS id,
        record ->> 'customer_account_id' AS account_id,
        upper(record ->> 'status') AS status,
        upper(record ->> 'severity') AS severity,
        coalesce(try_cast(record ->> 'updated_at' AS TIMESTAMP), (FROM settings)) AS updated_at
    FROM exported
),
newest AS (
    SELECT DISTINCT ON (entity, id) * FROM versions
    ORDER BY updated_at DESC, file_id DESC, place DESC
),
unresolved AS (
    FROM newest WHERE entity = 'service_incidents' AND status IN (FROM open_statuses)
)
SELECT (SELECT count(*) FROM unresolved) AS total_open_incidents,
    (SELECT count(*) FROM unresolved WHERE severity = 'P1') AS open_p1_incidents,
    count(*) FILTER (entity = 'service_orders' AND status = 'PROVISIONING')
        AS orders_in_provisioning,
    count(*) FILTER (entity = 'field_technicians' AND status = 'AVAILABLE')
        AS available_technicians,
    (
        SELECT count(*)
        FROM newest LEFT JOIN active ON id = incident_id
        WHERE entity = 'service_incidents'
            AND account_id IN (SELECT id FROM newest WHERE entity = 'customer_accounts')
    ) AS board_rows
FROM newest
