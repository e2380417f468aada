SELECT row_number() OVER (ORDER BY created_at DESC, audit_id)::INT AS position,
    * EXCLUDE (agent_name)
FROM agent_audit_log
WHERE agent_name = 'incident_triage'
QUALIFY position <= 15
