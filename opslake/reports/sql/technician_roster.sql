SELECT market,
    row_number() OVER (
        PARTITION BY market
        ORDER BY status NULLS FIRST, skill_level DESC NULLS LAST, technician_id NULLS FIRST
    ) AS position,
    technician_id, technician_name, status, skill_level
FROM technicians
