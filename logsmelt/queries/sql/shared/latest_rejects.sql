-- The latest row of each quarantined record without its stored fields, and when the record was first rejected.
SELECT record_id AS stored_id, raw_payload, source_file, ingested_at,
    min(quarantined_at) OVER (PARTITION BY record_id) AS quarantined_at
FROM agent_logs_quarantine
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC, source_file, raw_payload) = 1
