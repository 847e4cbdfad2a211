WITH lines AS (SELECT * FROM agent_logs_raw),
checked AS ({{checked_lines}})
SELECT agent_id, execution_status, duration_ms, raw_payload, source_file, ingested_at, record_id FROM checked
