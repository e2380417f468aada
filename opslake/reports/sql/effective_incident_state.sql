SELECT incident_id, status, ops_notes,
    CASE
        WHEN incident_id IN (SELECT incident_id FROM service_incident_ops_writeback)
            THEN 'writeback'
        WHEN incident_id IN (SELECT incident_id FROM service_incident_ops) THEN 'mirror'
        ELSE 'base'
    END AS status_source
FROM live
