WITH lines AS (SELECT * FROM agent_logs_raw),
checked AS ({{checked_lines}})
SELECT count(*) AS total_rows, count(*) FILTER (is_valid) AS valid_rows, count(*) FILTER (NOT is_valid) AS quarantined_rows,
    quarantined_rows / greatest(total_rows, 1) AS quarantine_ratio, 4 * quarantined_rows > total_rows AS gate_tripped,
    count(*) FILTER (list_contains(dq_failed_rules, 'valid_json')) AS valid_json_failures,
    count(*) FILTER (list_contains(dq_failed_rules, 'agent_id_present')) AS agent_id_present_failures,
    count(*) FILTER (list_contains(dq_failed_rules, 'status_in_vocabulary')) AS status_in_vocabulary_failures,
    count(*) FILTER (list_contains(dq_failed_rules, 'duration_non_negative')) AS duration_non_negative_failures
FROM checked
