WITH markets AS (
    SELECT market AS name FROM incidents
    UNION SELECT market FROM service_orders
    UNION SELECT market FROM technicians
    UNION SELECT upper(market) FROM triage_calls WHERE tool_name = 'summarize_market_health'
)
SELECT name AS market,
    (SELECT count(*) FROM incidents WHERE market = name AND status IN (FROM open_statuses))
        AS open_incidents,
    (SELECT count(*) FROM incidents WHERE market = name AND severity = 'P1' AND status <> 'CLOSED')
        AS open_p1,
    (SELECT count(*) FROM service_orders WHERE market = name AND status = 'PROVISIONING')
        AS orders_provisioning,
    (SELECT count(*) FROM technicians WHERE market = name AND status = 'AVAILABLE')
        AS available_technicians
FROM markets
WHERE name IS NOT NULL
