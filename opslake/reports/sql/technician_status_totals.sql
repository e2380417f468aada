SELECT market,
    count(*) FILTER (status = 'AVAILABLE') AS available_count,
    count(*) FILTER (status IS DISTINCT FROM 'AVAILABLE') AS busy_count
FROM technicians LEFT JOIN active USING (technician_id)
WHERE market <> ''
GROUP BY ALL
