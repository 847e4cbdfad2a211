WITH agents AS (
    SELECT agent_id, count(*) AS total_runs, count(*) FILTER (execution_status <> 'success') AS unsuccessful_runs,
        (sum(duration_ms) FILTER (execution_status <> 'success'))::BIGINT AS wasted_ms
    FROM agent_logs_clean GROUP BY 1 HAVING unsuccessful_runs > 0
)
SELECT agent_id, row_number() OVER worst_first AS failure_rank, total_runs, unsuccessful_runs, wasted_ms,
    unsuccessful_runs / sum(unsuccessful_runs) OVER () AS failure_share,
    sum(unsuccessful_runs) OVER worst_first / sum(unsuccessful_runs) OVER () AS cumulative_share
FROM agents
WINDOW worst_first AS (ORDER BY unsuccessful_runs DESC, agent_id)
