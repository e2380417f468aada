SELECT market, count(*) AS order_count, rank() OVER (ORDER BY count(*) DESC)::INT AS backlog_rank
FROM service_orders
WHERE status = 'PENDING' AND service_type = 'FIBER'
GROUP BY market
