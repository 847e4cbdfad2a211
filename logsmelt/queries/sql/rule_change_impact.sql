WITH lines AS (SELECT * FROM agent_logs_raw),
checked AS ({{checked_lines}}),
judged AS (
    SELECT source_system, is_valid, coalesce(
        agent_id <> '' AND agent_id NOT LIKE ' %' AND agent_id NOT LIKE '% '
        AND execution_status IN ('success', 'failed', 'timeout', 'cancelled')
        AND duration_ms BETWEEN 0 AND 600000, false) AS would_be_valid
    FROM checked
)
SELECT source_system, count(*) AS total_rows,
    count(*) FILTER (would_be_valid AND NOT is_valid) AS newly_valid,
    count(*) FILTER (is_valid AND NOT would_be_valid) AS newly_invalid,
    count(*) FILTER (NOT is_valid) / count(*) AS current_ratio,
    count(*) FILTER (NOT would_be_valid) / count(*) AS candidate_ratio
FROM judged
GROUP BY 1
