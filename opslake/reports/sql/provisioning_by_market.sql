SELECT market, count(*) AS order_count
FROM service_orders
WHERE status = 'PROVISIONING'
GROUP BY ALL
