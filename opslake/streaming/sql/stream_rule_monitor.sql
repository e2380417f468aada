SELECT landed_at::DATE AS landing_day,
    count(*) AS versions,
    count(*) - count(incident_id) AS bad_id,
    count(*) - count(*) FILTER (upper(severity) IN ('P1', 'P2', 'P3', 'P4')) AS bad_severity,
    count(*) - count(*) FILTER (
        upper(status) IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED', 'RESOLVED', 'CLOSED')) AS bad_status,
    count(*) FILTER (landed_at - INTERVAL 15 MINUTE > updated_at) AS late
FROM raw_service_incidents
GROUP BY landing_day
