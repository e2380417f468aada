SELECT market, service_type,
    avg(date_sub('hour', opened_at, coalesce(resolved_at, (FROM settings))))
        AS avg_hours_to_resolve,
    count(*) AS incident_count
FROM incidents
WHERE opened_at >= DATE '2025-03-25'
GROUP BY ALL
