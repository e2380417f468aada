SELECT market, service_type, status, count(*) AS order_count,
    count(*) FILTER (promised_date >= DATE '2025-04-24') AS on_track_count
FROM service_orders
GROUP BY ALL
