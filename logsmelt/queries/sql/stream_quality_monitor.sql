WITH lines AS (SELECT * FROM agent_logs_raw),
checked AS ({{checked_lines}})
SELECT source_system, date_trunc('hour', ingested_at) AS window_start, count(*) AS total_rows,
    count(*) FILTER (NOT is_valid) AS invalid_rows,
    count(*) FILTER (list_contains(dq_failed_rules, 'agent_id_present')) AS bad_agent_rows,
    count(*) FILTER (list_contains(dq_failed_rules, 'status_in_vocabulary')) AS bad_status_rows,
    count(*) FILTER (list_contains(dq_failed_rules, 'duration_non_negative')) AS bad_duration_rows,
    invalid_rows / total_rows AS quarantine_ratio, 4 * invalid_rows > total_rows AS alarm
FROM checked
GROUP BY 1, 2
