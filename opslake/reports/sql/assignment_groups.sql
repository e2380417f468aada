WITH RECURSIVE colleagues AS (
    SELECT DISTINCT one.technician_id, other.technician_id AS colleague_id
    FROM active AS one JOIN active AS other USING (incident_id)
),
reachable AS (
    FROM colleagues
    UNION
    SELECT reachable.technician_id, colleagues.colleague_id
    FROM reachable JOIN colleagues ON reachable.colleague_id = colleagues.technician_id
),
members AS (
    SELECT technician_id, min(colleague_id) AS group_id FROM reachable GROUP BY ALL
),
sizes AS (
    SELECT group_id, count(DISTINCT technician_id) AS group_technicians,
        count(DISTINCT incident_id) AS group_incidents
    FROM members JOIN active USING (technician_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_id)
