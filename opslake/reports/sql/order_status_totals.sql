SELECT status, count(*) AS order_count
FROM service_orders
GROUP BY ALL
