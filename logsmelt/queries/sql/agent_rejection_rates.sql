WITH records AS (
    SELECT agent_id, record_id, source_file, true AS accepted FROM agent_logs_clean
    UNION ALL
    SELECT agent_id, record_id, source_file, false FROM agent_logs_quarantine WHERE agent_id IS NOT NULL
)
SELECT agent_id, count(*) FILTER (accepted) AS accepted_records,
    count(DISTINCT record_id) FILTER (NOT accepted) AS rejected_records,
    count(DISTINCT source_file) FILTER (NOT accepted) AS rejected_files,
    rejected_records / (accepted_records + rejected_records) AS rejection_rate
FROM records
GROUP BY 1
