SELECT ['agent_week', 'agent', 'week', 'fleet'][grouping(agent_id, week_start) + 1] AS grain, agent_id, week_start,
    count(*) AS total_runs,
    count(*) FILTER (execution_status = 'success') AS success_runs,
    count(*) FILTER (execution_status = 'failed') AS failed_runs,
    count(*) FILTER (execution_status = 'timeout') AS timeout_runs,
    sum(duration_ms)::BIGINT AS total_duration_ms, count(DISTINCT agent_id) AS agents
FROM (SELECT *, date_trunc('week', ingested_at)::DATE AS week_start FROM agent_logs_clean)
GROUP BY CUBE (agent_id, week_start)
HAVING count(*) > 0
