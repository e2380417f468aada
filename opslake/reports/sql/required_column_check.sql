WITH filled AS (
    SELECT 'customer_account' AS table_name, count(*) AS row_count,
        count(COLUMNS(* EXCLUDE (updated_at)))
    FROM accounts
    UNION ALL BY NAME
    SELECT 'service_incident' AS table_name, count(*) AS row_count, count(COLUMNS(
        ['incident_id', 'customer_account_id', 'market', 'severity', 'status', 'title',
        'opened_at']))
    FROM incidents
    UNION ALL BY NAME
    SELECT 'service_order' AS table_name, count(*) AS row_count,
        count(COLUMNS(* EXCLUDE (promised_date, updated_at)))
    FROM service_orders
    UNION ALL BY NAME
    SELECT 'field_technician' AS table_name, count(*) AS row_count,
        count(COLUMNS(* EXCLUDE (updated_at)))
    FROM technicians
)
SELECT table_name, column_name, row_count, row_count - present AS null_count,
    row_count = present AS passed
FROM filled UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
