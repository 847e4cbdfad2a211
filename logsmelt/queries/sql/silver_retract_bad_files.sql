WITH accepted AS (SELECT source_file, count(*) AS accepted FROM agent_logs_clean GROUP BY 1),
rejected AS (SELECT source_file, count(DISTINCT record_id) AS rejected FROM agent_logs_quarantine GROUP BY 1)
SELECT * FROM agent_logs_clean
WHERE source_file NOT IN (
    SELECT source_file FROM accepted JOIN rejected USING (source_file) WHERE 4 * rejected > accepted + rejected
)
