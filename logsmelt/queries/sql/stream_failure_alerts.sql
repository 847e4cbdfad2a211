SELECT agent_id, time_bucket(INTERVAL 6 HOUR, ingested_at) - to_hours(hours_back) AS window_start, count(*) AS runs,
    count(*) FILTER (execution_status <> 'success') AS unsuccessful_runs,
    count(*) FILTER (execution_status = 'timeout') AS timeout_runs,
    unsuccessful_runs / runs AS failure_rate
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM agent_logs_clean)
GROUP BY 1, 2
HAVING unsuccessful_runs >= 2 AND 4 * unsuccessful_runs > runs
