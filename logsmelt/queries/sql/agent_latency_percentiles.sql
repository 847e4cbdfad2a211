SELECT agent_id, execution_status, runs, ordered[1] AS min_ms,
    ordered[(50 * runs + 99) // 100] AS p50_ms, ordered[(90 * runs + 99) // 100] AS p90_ms,
    ordered[(95 * runs + 99) // 100] AS p95_ms, ordered[(99 * runs + 99) // 100] AS p99_ms, ordered[-1] AS max_ms
FROM (
    SELECT agent_id, execution_status, count(*) AS runs, list_sort(list(duration_ms)) AS ordered
    FROM agent_logs_clean GROUP BY 1, 2
)
