WITH calls AS (
    SELECT DISTINCT call_id, upper(trim(market, ' ')) AS market,
        upper(coalesce(min_skill_level, '')) AS least_skill
    FROM triage_calls
    WHERE tool_name = 'recommend_technician'
)
SELECT call_id,
    row_number() OVER (
        PARTITION BY call_id ORDER BY skill_level DESC NULLS LAST, technician_id NULLS FIRST
    )::INT AS position,
    technician_id, technician_name, market, skill_level, status
FROM calls JOIN technicians USING (market)
WHERE market <> '' AND status = 'AVAILABLE' AND (least_skill = '' OR skill_level >= least_skill)
QUALIFY position <= 5
