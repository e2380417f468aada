SELECT market,
    count(*) FILTER (status = 'AVAILABLE') AS available_count,
    count(*) FILTER (status <> 'AVAILABLE') AS busy_count
FROM technicians
GROUP BY ALL
