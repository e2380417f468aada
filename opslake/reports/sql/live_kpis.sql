SELECT count(*) AS total_open_incidents,
    count(*) FILTER (severity = 'P1') AS open_p1_incidents,
    (SELECT count(*) FILTER (status = 'PROVISIONING') FROM service_orders)
        AS orders_in_provisioning,
    (SELECT count(*) FILTER (status = 'AVAILABLE') FROM technicians) AS available_technicians,
    (SELECT count(*) FROM incidents WHERE incident_id[:5] IN ('INC-L', 'INC-S'))
        AS stream_incidents,
    (SELECT max(updated_at) FROM incidents) AS last_update
FROM live
WHERE status IN (FROM open_statuses)
