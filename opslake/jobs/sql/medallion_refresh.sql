SELECT table_name, rule_name, count(*) FILTER (ok) AS passed,
    count(*) FILTER (ok IS NOT TRUE) AS failed
FROM rule_outcomes
GROUP BY ALL
