WITH old_incidents AS (
    SELECT DISTINCT ON (incident_id) * FROM incident_versions
    WHERE landed_at < DATE '2025-04-21' ORDER BY updated_at DESC, seq DESC
),
earlier AS (
    SELECT * EXCLUDE (landed_at, seq) FROM old_incidents
    WHERE incident_id IS NOT NULL AND status IN (FROM open_statuses)
),
later AS (
    FROM incidents WHERE incident_id IS NOT NULL AND status IN (FROM open_statuses)
)
SELECT if(incident_id IN (SELECT incident_id FROM earlier), 'update_after', 'insert')
    AS change_type, *
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT if(incident_id IN (SELECT incident_id FROM later), 'update_before', 'delete'), *
FROM (FROM earlier EXCEPT FROM later)
