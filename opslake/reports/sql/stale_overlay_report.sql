WITH top_layer AS (
    SELECT incident_id, 'writeback' AS layer, status, updated_at FROM service_incident_ops_writeback
    UNION ALL
    SELECT incident_id, 'mirror', status, updated_at
    FROM service_incident_ops ANTI JOIN service_incident_ops_writeback USING (incident_id)
)
SELECT incident_id, layer, incidents.status AS feed_status, top_layer.status AS overlay_status,
    incidents.updated_at AS feed_updated_at, top_layer.updated_at AS overlay_updated_at,
    (incidents.status IN (FROM open_statuses) AND top_layer.status NOT IN (FROM open_statuses))
        IS TRUE AS hides_open
FROM incidents JOIN top_layer USING (incident_id)
WHERE top_layer.updated_at < incidents.updated_at
    AND top_layer.status IS DISTINCT FROM incidents.status
