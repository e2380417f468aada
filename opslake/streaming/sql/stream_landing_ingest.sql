SELECT * FROM raw_service_incidents
