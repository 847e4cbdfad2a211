WITH looked_up AS (
    SELECT source_file, record_id,
        record_id IN (SELECT record_id FROM agent_logs_clean) AS in_silver,
        record_id IN (SELECT record_id FROM agent_logs_quarantine) AS in_quarantine
    FROM (SELECT source_file, sha256(source_file || '||' || raw_payload) AS record_id FROM agent_logs_raw)
)
SELECT source_file, count(*) AS bronze_rows, count(DISTINCT record_id) AS records,
    count(DISTINCT record_id) FILTER (in_silver AND NOT in_quarantine) AS silver_only,
    count(DISTINCT record_id) FILTER (NOT in_silver AND in_quarantine) AS quarantine_only,
    count(DISTINCT record_id) FILTER (in_silver AND in_quarantine) AS in_both,
    count(DISTINCT record_id) FILTER (NOT in_silver AND NOT in_quarantine) AS unaccounted
FROM looked_up
GROUP BY 1
