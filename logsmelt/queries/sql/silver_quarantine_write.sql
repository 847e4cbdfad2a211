WITH lines AS (SELECT * FROM agent_logs_raw),
checked AS ({{checked_lines}}),
rejected AS (
    SELECT agent_id, execution_status, duration_ms, raw_payload, source_file, ingested_at, record_id, dq_failed_rules
    FROM checked
    WHERE NOT is_valid
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC, source_file) = 1
)
SELECT * FROM rejected
UNION ALL BY NAME
SELECT * EXCLUDE (quarantined_at) FROM agent_logs_quarantine ANTI JOIN rejected USING (record_id)
