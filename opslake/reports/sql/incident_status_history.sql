WITH dated AS (
    SELECT DISTINCT incident_id, updated_at, seq, upper(status) AS status
    FROM raw_service_incidents
    WHERE incident_id IS NOT NULL AND updated_at IS NOT NULL
),
marked AS (
    SELECT *, lag([status]) OVER (PARTITION BY incident_id ORDER BY updated_at, seq)
        IS DISTINCT FROM [status] AS changed
    FROM dated
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY incident_id ORDER BY updated_at, seq)
        AS spell
    FROM marked
)
SELECT incident_id, spell, status, min(updated_at) AS valid_from,
    lead(min(updated_at)) OVER (PARTITION BY incident_id ORDER BY spell) AS valid_to,
    count(*) AS versions
FROM numbered
GROUP BY incident_id, spell, status
