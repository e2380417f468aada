WITH judged AS (
    SELECT market, service_type, EXISTS (
        FROM incidents AS earlier
        WHERE earlier.customer_account_id = this.customer_account_id
            AND earlier.service_type = this.service_type
            AND earlier.opened_at < this.opened_at
            AND earlier.resolved_at BETWEEN this.opened_at - INTERVAL 7 DAY AND this.opened_at
    ) AS repeats
    FROM incidents AS this
)
SELECT market, service_type, count(*) AS incident_count, count(*) FILTER (repeats) AS repeat_count,
    repeat_count / incident_count AS repeat_rate
FROM judged
GROUP BY market, service_type
