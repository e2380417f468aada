SELECT market,
    count(*) FILTER (severity = 'P1') AS p1, count(*) FILTER (severity = 'P2') AS p2,
    count(*) FILTER (severity = 'P3') AS p3, count(*) FILTER (severity = 'P4') AS p4
FROM mirrored
WHERE status IN (FROM open_statuses) AND market <> ''
GROUP BY ALL
