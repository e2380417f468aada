WITH counts (check_name, tolerance, checked, bad) AS (
    SELECT 'row_count_parity', 0.1, count(*),
        abs(count(*) - (SELECT count(*) FROM service_incident_ops))
    FROM incidents
    UNION ALL
    SELECT 'pk_uniqueness', 0, count(*), count(*) FILTER (holders > 1)
    FROM (
        SELECT count(*) AS holders FROM bridge_incident_technician
        GROUP BY incident_id, technician_id
    )
    UNION ALL
    SELECT 'fk_orphan_rate', 0.01, count(*), count(*) FILTER (account_id IS NULL)
    FROM service_orders LEFT JOIN accounts ON customer_account_id = account_id
    WHERE customer_account_id IS NOT NULL
    UNION ALL
    SELECT 'writeback_roundtrip', 0, count(*), count(*) FILTER (
        last_edit < TIMESTAMP '2025-04-24 11:45:00' AND (updated_at >= last_edit) IS NOT TRUE)
    FROM (SELECT incident_id, max(edited_at) AS last_edit FROM edits GROUP BY ALL)
    LEFT JOIN service_incident_ops_writeback USING (incident_id)
)
SELECT check_name, checked, bad, 100 * bad / nullif(checked, 0) AS bad_pct,
    bad = 0 OR (bad_pct <= tolerance) IS TRUE AS passed
FROM counts
