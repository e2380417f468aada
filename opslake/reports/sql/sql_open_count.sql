SELECT 'ARDENMOOR' AS market, 'P1' AS severity, count(*) AS open_count
FROM incidents
WHERE incidents.market = 'ARDENMOOR' AND incidents.severity = 'P1'
    AND status IN (FROM open_statuses)
