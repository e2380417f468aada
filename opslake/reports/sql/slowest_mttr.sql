WITH totals AS (
    SELECT market, service_type, count(*) AS incident_count,
        sum(date_sub('hour', opened_at, coalesce(resolved_at, (FROM settings)))) AS hours
    FROM incidents
    WHERE opened_at >= DATE '2025-03-25'
    GROUP BY ALL
),
means AS (
    -- In whole numbers, so that a mean exactly between two tenths goes away from zero.
    SELECT *,
        sign(hours) * ((20 * abs(hours) + incident_count) // (2 * incident_count)) / 10 AS avg_hours
    FROM totals
)
SELECT row_number() OVER (ORDER BY avg_hours DESC, market NULLS FIRST, service_type NULLS FIRST)::INT
        AS position,
    market, avg_hours, incident_count
FROM means
QUALIFY position <= 12
