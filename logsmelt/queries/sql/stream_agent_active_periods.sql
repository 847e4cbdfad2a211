WITH marked AS (
    SELECT *, ingested_at > lag(ingested_at) OVER (PARTITION BY agent_id ORDER BY ingested_at) + INTERVAL 24 HOUR AS starts
    FROM agent_logs_clean
),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY agent_id ORDER BY ingested_at) AS period FROM marked)
SELECT agent_id, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen, count(*) AS runs,
    count(*) FILTER (execution_status <> 'success') AS unsuccessful_runs
FROM numbered
GROUP BY agent_id, period
