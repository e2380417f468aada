WITH old_accounts AS (
    SELECT DISTINCT ON (account_id) * FROM account_versions
    WHERE landed_at < DATE '2025-04-21' ORDER BY updated_at DESC, seq DESC
),
old_incidents AS (
    SELECT DISTINCT ON (incident_id) * FROM incident_versions
    WHERE landed_at < DATE '2025-04-21' ORDER BY updated_at DESC, seq DESC
),
old_technicians AS (
    SELECT DISTINCT ON (technician_id) * FROM technician_versions
    WHERE landed_at < DATE '2025-04-21' ORDER BY updated_at DESC, seq DESC
),
old_board AS (
    SELECT incident.incident_id, title, severity, coalesce(mirror.status, incident.status),
        incident.market, service_type, opened_at, coalesce(mirror.ops_notes, incident.ops_notes),
        account_name, tier, person.technician_id, technician_name, person.status,
        assignment_status, assigned_at
    FROM old_incidents AS incident
    JOIN old_accounts ON customer_account_id = account_id
    LEFT JOIN (FROM service_incident_ops WHERE updated_at < DATE '2025-04-21') AS mirror
        USING (incident_id)
    LEFT JOIN (FROM active WHERE assigned_at < DATE '2025-04-21') AS link USING (incident_id)
    LEFT JOIN old_technicians AS person ON link.technician_id = person.technician_id
)
SELECT * EXCLUDE (copies), sum(copies)::BIGINT AS copies_change
FROM (SELECT *, 1 AS copies FROM board UNION ALL SELECT *, -1 FROM old_board)
GROUP BY ALL
HAVING sum(copies) <> 0
