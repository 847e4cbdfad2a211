WITH lines AS ({{latest_rejects}}),
relaxed AS (
    SELECT * REPLACE (list_filter(
        dq_failed_rules,
        lambda rule: rule != 'status_in_vocabulary' OR coalesce(execution_status, '') NOT IN ('cancelled', 'rate_limited', 'running')
    ) AS dq_failed_rules)
    FROM ({{checked_lines}})
)
SELECT stored_id AS record_id, agent_id, execution_status, duration_ms, source_file, ingested_at, dq_failed_rules,
    len(dq_failed_rules) = 0 OR stored_id IN (SELECT record_id FROM agent_logs_clean) AS in_silver,
    IF(len(dq_failed_rules) = 0, 0, (SELECT count(*) FROM agent_logs_quarantine AS stored WHERE stored.record_id = stored_id))
        AS quarantine_rows
FROM relaxed
