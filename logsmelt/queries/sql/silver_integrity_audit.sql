WITH lines AS (SELECT source_file, raw_payload, silver AS stored FROM agent_logs_clean AS silver),
checked AS ({{checked_lines}})
SELECT source_file, count(*) AS row_count,
    count(*) FILTER (stored.record_id != record_id) AS wrong_keys,
    count(*) FILTER (
        stored.agent_id IS DISTINCT FROM agent_id
        OR stored.execution_status IS DISTINCT FROM execution_status
        OR stored.duration_ms IS DISTINCT FROM duration_ms
    ) AS altered_rows,
    count(*) FILTER (
        replace(stored.agent_id, ' ', '') = ''
        OR stored.execution_status NOT IN ('success', 'failed', 'timeout')
        OR stored.duration_ms < 0
    ) AS invalid_rows
FROM checked
GROUP BY 1
