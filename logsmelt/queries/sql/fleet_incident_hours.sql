WITH rated AS (
    SELECT agent_id, date_trunc('hour', ingested_at) AS hour_start, (execution_status != 'success')::INTEGER AS failed,
        sum(failed) OVER agent / count(*) OVER agent AS usual_rate,
        sum(failed) OVER agent_hour / count(*) OVER agent_hour AS hour_rate
    FROM agent_logs_clean
    WINDOW agent AS (PARTITION BY agent_id), agent_hour AS (PARTITION BY agent_id, date_trunc('hour', ingested_at))
)
SELECT hour_start, count(*) AS runs, sum(failed)::BIGINT AS unsuccessful_runs,
    sum(usual_rate) AS expected_unsuccessful,
    count(DISTINCT agent_id) FILTER (hour_rate > usual_rate) AS affected_agents,
    coalesce((unsuccessful_runs - expected_unsuccessful) / nullif(sqrt(sum(usual_rate * (1 - usual_rate))), 0), 0) AS score,
    score > 3 AND affected_agents >= 3 AS is_incident
FROM rated
GROUP BY 1
