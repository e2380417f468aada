WITH alarms AS (
    SELECT DISTINCT customer_account_id, incident_id, opened_at
    FROM raw_service_incidents
    WHERE customer_account_id IS NOT NULL AND incident_id IS NOT NULL AND opened_at IS NOT NULL
),
marked AS (
    SELECT *, opened_at - INTERVAL 1 HOUR > lag(opened_at) OVER (
        PARTITION BY customer_account_id ORDER BY opened_at) AS after_pause
    FROM alarms
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY customer_account_id ORDER BY opened_at) AS burst
    FROM marked
)
SELECT customer_account_id, min(opened_at) AS first_opened_at, max(opened_at) AS last_opened_at,
    count(*) AS alarms
FROM numbered
GROUP BY customer_account_id, burst
