SELECT * FROM service_orders
