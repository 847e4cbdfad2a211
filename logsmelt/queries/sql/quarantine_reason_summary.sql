WITH listed AS (SELECT *, list_filter(dq_failed_rules, lambda rule: rule IS NOT NULL) AS rules FROM agent_logs_quarantine)
SELECT CASE WHEN len(rules) > 0 THEN array_to_string(rules, ',') ELSE 'unrecorded' END AS reasons,
    count(*) AS row_count, count(DISTINCT record_id) AS records, count(DISTINCT source_file) AS source_files,
    min(quarantined_at) AS first_quarantined_at, max(quarantined_at) AS last_quarantined_at,
    first(raw_payload ORDER BY record_id, raw_payload) AS example_payload
FROM listed
GROUP BY 1
