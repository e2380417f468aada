WITH histories AS (
    SELECT last(upper(market) ORDER BY updated_at, seq) AS market,
        last(upper(service_type) ORDER BY updated_at, seq) AS service_type,
        min(updated_at) AS placed,
        min(updated_at) FILTER (upper(status) = 'ACTIVE') AS delivered,
        first(promised_date ORDER BY updated_at, seq) FILTER (promised_date IS NOT NULL) AS promise,
        max(promised_date) AS latest_promise
    FROM raw_service_orders
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY order_id
)
SELECT market, service_type, count(*) AS order_count,
    count(*) FILTER (latest_promise > promise) AS slipped_count,
    count(delivered) AS delivered_count,
    count(*) FILTER (delivered::DATE <= promise) AS on_time_count,
    count(*) FILTER (delivered::DATE > promise) AS late_count,
    avg(epoch(delivered - placed) / 86400) AS avg_lead_days
FROM histories
GROUP BY ALL
