SELECT technician_id, technician_name, market,
    count(*) OVER (PARTITION BY market) AS market_total, count(*) OVER () AS overall_total
FROM technicians
WHERE status = 'AVAILABLE' AND skill_level = 'L2'
