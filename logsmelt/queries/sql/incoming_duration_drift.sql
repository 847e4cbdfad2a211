WITH lines AS (SELECT * FROM agent_logs_raw),
checked AS ({{checked_lines}}),
runs AS (
    SELECT agent_id, duration_ms, true AS is_stored FROM agent_logs_clean
    UNION ALL
    SELECT agent_id, duration_ms, false FROM ({{latest_valid}}) ANTI JOIN agent_logs_clean USING (record_id)
),
shares AS (
    SELECT agent_id,
        count(*) FILTER (is_stored) OVER agent AS stored_runs,
        count(*) FILTER (NOT is_stored) OVER agent AS incoming_runs,
        count(*) FILTER (is_stored) OVER so_far / nullif(stored_runs, 0)
            - count(*) FILTER (NOT is_stored) OVER so_far / incoming_runs AS gap
    FROM runs
    WINDOW agent AS (PARTITION BY agent_id), so_far AS (PARTITION BY agent_id ORDER BY duration_ms)
)
SELECT agent_id, stored_runs, incoming_runs, max(abs(gap)) AS distance,
    1.63 * sqrt(1 / nullif(stored_runs, 0) + 1 / incoming_runs) AS chance_limit,
    distance > chance_limit AS drifted
FROM shares
WHERE incoming_runs > 0
GROUP BY 1, 2, 3
