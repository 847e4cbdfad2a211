WITH lines AS ({{latest_rejects}})
SELECT agent_id, execution_status, duration_ms, raw_payload, source_file, ingested_at, stored_id AS record_id,
    dq_failed_rules, quarantined_at
FROM ({{checked_lines}})
