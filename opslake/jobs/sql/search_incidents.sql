WITH calls AS (
    SELECT DISTINCT call_id, upper(coalesce(market, '')) AS place,
        upper(coalesce(severity, '')) AS grade, lower(coalesce(keyword, '')) AS word
    FROM triage_calls
    WHERE tool_name = 'search_incidents'
),
searched AS MATERIALIZED (
    SELECT *, lower(title) AS title_text, lower(description) AS description_text
    FROM live
    WHERE status IN (FROM open_statuses)
)
SELECT call_id,
    row_number() OVER (
        PARTITION BY call_id ORDER BY urgency, opened_at NULLS FIRST, incident_id NULLS FIRST
    )::INT AS position,
    incident_id, title, severity, status, market, service_type, opened_at
FROM calls JOIN searched
    ON (place = '' OR place = market) AND (grade = '' OR grade = severity)
    AND (word = '' OR contains(title_text, word) OR contains(description_text, word))
QUALIFY position <= 25
