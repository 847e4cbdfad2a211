SELECT record_id, raw_payload, source_file, source_system, ingested_at,
    min(ingested_at) OVER (PARTITION BY record_id) AS first_ingested_at,
    count(*) OVER (PARTITION BY record_id) AS copies
FROM (SELECT *, sha256(source_file || '||' || raw_payload) AS record_id FROM agent_logs_raw)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC, source_file, source_system) = 1
