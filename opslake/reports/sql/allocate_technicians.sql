WITH waiting AS (
    SELECT incident_id, market, severity,
        row_number() OVER (PARTITION BY market ORDER BY urgency, opened_at NULLS FIRST, incident_id)
            AS turn
    FROM live ANTI JOIN active USING (incident_id)
    WHERE incident_id IS NOT NULL AND status IN ('OPEN', 'IN_PROGRESS')
),
available AS (
    SELECT technician_id, market,
        row_number() OVER (PARTITION BY market ORDER BY skill_level DESC NULLS LAST, technician_id)
            AS turn
    FROM technicians
    WHERE technician_id IS NOT NULL AND status = 'AVAILABLE'
)
SELECT incident_id, market, severity, technician_id
FROM waiting LEFT JOIN available USING (market, turn)
