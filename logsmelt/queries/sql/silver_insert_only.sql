WITH lines AS (SELECT * FROM agent_logs_raw),
checked AS ({{checked_lines}})
SELECT record_id, agent_id, execution_status, duration_ms, raw_payload, source_file, ingested_at
FROM checked ANTI JOIN agent_logs_clean USING (record_id)
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at, source_file) = 1
UNION ALL BY NAME
SELECT * FROM agent_logs_clean
