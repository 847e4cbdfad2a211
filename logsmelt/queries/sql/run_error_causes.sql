WITH failures AS (
    SELECT *, regexp_replace(error_text, '[0-9]+', '#', 'g') AS cause,
        count(*) OVER (PARTITION BY execution_status, cause, agent_id) AS agent_runs
    FROM ({{wide_records}})
    WHERE execution_status != 'success'
)
SELECT execution_status, cause, count(*) AS runs, count(DISTINCT agent_id) AS agents,
    first(agent_id ORDER BY agent_runs DESC, agent_id) AS top_agent_id, max(agent_runs) AS top_agent_runs,
    min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM failures
GROUP BY 1, 2
