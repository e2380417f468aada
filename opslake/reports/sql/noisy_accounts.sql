SELECT customer_account_id, count(*) AS rows_estimate, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM raw_service_incidents
WHERE customer_account_id IS NOT NULL
GROUP BY customer_account_id
QUALIFY 100 * rows_estimate >= total_rows
