WITH lines AS (SELECT * FROM agent_logs_raw),
checked AS ({{checked_lines}})
SELECT record_id, ingested_at, agent_id, execution_status, duration_ms, dq_failed_rules, is_valid FROM checked
