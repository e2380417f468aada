WITH faults AS (
    SELECT customer_account_id AS account_id, count(*) AS opened,
        count(*) FILTER (severity = 'P1') AS p1, min(opened_at) AS oldest_opened_at
    FROM live WHERE status IN (FROM open_statuses) GROUP BY ALL
),
backlog AS (
    SELECT customer_account_id AS account_id, count(*) AS unfinished,
        count(*) FILTER (promised_date < DATE '2025-04-24') AS overdue
    FROM service_orders WHERE status IN ('PENDING', 'PROVISIONING') GROUP BY ALL
)
SELECT account_id, account_name, tier, coalesce(opened, 0) AS open_incidents,
    coalesce(p1, 0) AS open_p1, oldest_opened_at, coalesce(unfinished, 0) AS unfinished_orders,
    coalesce(overdue, 0) AS overdue_orders
FROM accounts LEFT JOIN faults USING (account_id) LEFT JOIN backlog USING (account_id)
WHERE opened > 0 OR unfinished > 0
