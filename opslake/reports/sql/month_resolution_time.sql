SELECT service_type, avg(date_sub('hour', opened_at, resolved_at)) AS avg_hours_to_resolve,
    count(*) AS incident_count
FROM incidents
WHERE opened_at IS NOT NULL AND strftime(resolved_at, '%Y-%m') = '2025-04'
GROUP BY ALL
