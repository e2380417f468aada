-- What the cross-check statements share: current rows, overlays, the board and usable requests.
WITH settings AS (
    SELECT TIMESTAMP '2025-04-24 12:00:00' AS as_of
),
account_versions AS (
    SELECT * REPLACE (
        trim(account_name, ' ') AS account_name, upper(market) AS market, upper(tier) AS tier,
        coalesce(updated_at, (FROM settings)) AS updated_at)
    FROM raw_customer_accounts
),
incident_versions AS (
    SELECT * REPLACE (
        upper(market) AS market, upper(severity) AS severity, upper(status) AS status,
        trim(title, ' ') AS title, upper(service_type) AS service_type,
        coalesce(updated_at, (FROM settings)) AS updated_at)
    FROM raw_service_incidents
),
order_versions AS (
    SELECT * REPLACE (
        upper(service_type) AS service_type, upper(status) AS status, upper(market) AS market,
        coalesce(updated_at, (FROM settings)) AS updated_at)
    FROM raw_service_orders
),
technician_versions AS (
    SELECT * REPLACE (
        trim(technician_name, ' ') AS technician_name, upper(market) AS market,
        upper(status) AS status, upper(skill_level) AS skill_level,
        coalesce(updated_at, (FROM settings)) AS updated_at)
    FROM raw_field_technicians
),
accounts AS (
    SELECT * EXCLUDE (landed_at, seq) FROM account_versions
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, seq DESC) = 1
),
incidents AS (
    SELECT * EXCLUDE (landed_at, seq) FROM incident_versions
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_at DESC, seq DESC) = 1
),
service_orders AS (
    SELECT * EXCLUDE (landed_at, seq) FROM order_versions
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, seq DESC) = 1
),
technicians AS (
    SELECT * EXCLUDE (landed_at, seq) FROM technician_versions
    QUALIFY row_number() OVER (PARTITION BY technician_id ORDER BY updated_at DESC, seq DESC) = 1
),
open_statuses AS (
    SELECT unnest(['OPEN', 'IN_PROGRESS', 'DISPATCHED'])
),
mirrored AS (
    SELECT incidents.* REPLACE (
        coalesce(mirror.status, incidents.status) AS status,
        coalesce(mirror.ops_notes, incidents.ops_notes) AS ops_notes)
    FROM incidents LEFT JOIN service_incident_ops AS mirror USING (incident_id)
),
live AS (
    SELECT mirrored.* REPLACE (
        coalesce(writeback.status, mirrored.status) AS status,
        coalesce(writeback.ops_notes, mirrored.ops_notes) AS ops_notes),
        coalesce(list_position(['P1', 'P2', 'P3'], severity), 4) AS urgency
    FROM mirrored LEFT JOIN service_incident_ops_writeback AS writeback USING (incident_id)
),
active AS (
    FROM bridge_incident_technician WHERE assignment_status IN ('PROPOSED', 'CONFIRMED')
),
crews AS (
    SELECT incident_id, technicians.technician_id, technician_name, status AS technician_status,
        assignment_status, assigned_at
    FROM active LEFT JOIN technicians ON active.technician_id = technicians.technician_id
),
board AS (
    SELECT incident_id, title, severity, status AS incident_status, mirrored.market, service_type,
        opened_at, ops_notes, account_name, tier AS account_tier, crews.* EXCLUDE (incident_id)
    FROM mirrored
    JOIN accounts ON customer_account_id = account_id
    LEFT JOIN crews USING (incident_id)
),
rule_outcomes (table_name, rule_name, row_id, value, ok) AS (
    SELECT 'customer_account', 'valid_account_id', account_id, account_id, account_id IS NOT NULL
    FROM accounts
    UNION ALL
    SELECT 'customer_account', 'valid_tier', account_id, tier,
        tier IN ('RESIDENTIAL', 'BUSINESS', 'ENTERPRISE')
    FROM accounts
    UNION ALL
    SELECT 'service_incident', 'valid_incident_id', incident_id, incident_id,
        incident_id IS NOT NULL
    FROM incidents
    UNION ALL
    SELECT 'service_incident', 'valid_severity', incident_id, severity,
        severity IN ('P1', 'P2', 'P3', 'P4')
    FROM incidents
    UNION ALL
    SELECT 'service_incident', 'valid_status', incident_id, status,
        status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED', 'RESOLVED', 'CLOSED')
    FROM incidents
    UNION ALL
    SELECT 'service_order', 'valid_order_id', order_id, order_id, order_id IS NOT NULL
    FROM service_orders
    UNION ALL
    SELECT 'service_order', 'valid_order_status', order_id, status,
        status IN ('PENDING', 'PROVISIONING', 'ACTIVE', 'CANCELLED')
    FROM service_orders
    UNION ALL
    SELECT 'field_technician', 'valid_technician_id', technician_id, technician_id,
        technician_id IS NOT NULL
    FROM technicians
    UNION ALL
    SELECT 'field_technician', 'valid_tech_status', technician_id, status,
        status IN ('AVAILABLE', 'DISPATCHED', 'OFF_DUTY')
    FROM technicians
),
edits AS (
    SELECT DISTINCT * FROM status_edits WHERE incident_id IS NOT NULL AND status <> ''
),
requests AS (
    SELECT DISTINCT * REPLACE (
        trim(incident_id, ' ') AS incident_id, trim(technician_id, ' ') AS technician_id)
    FROM dispatch_requests
),
valid_requests AS (
    SELECT requests.*
    FROM requests JOIN incidents USING (incident_id) JOIN technicians USING (technician_id)
    WHERE incident_id <> '' AND technician_id <> ''
        AND incidents.market IS NOT DISTINCT FROM technicians.market
),
export_arrays AS (
    SELECT file_id, entity,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS records
    FROM export_files
),
exported AS (
    SELECT file_id, entity, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM export_arrays
    WHERE list_bool_and([coalesce(json_type(item) = 'OBJECT', false) FOR item IN records])
)
