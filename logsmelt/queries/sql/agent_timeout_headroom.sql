WITH limits AS (
    SELECT agent_id, duration_ms AS limit_ms, count(*) AS runs_at_limit
    FROM agent_logs_clean
    WHERE execution_status = 'timeout' AND duration_ms > 0
    GROUP BY 1, 2
    HAVING count(*) > 1
    QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY runs_at_limit DESC, limit_ms DESC) = 1
),
successes AS (
    SELECT agent_id, count(*) AS runs, list_sort(list(duration_ms))[(99 * count(*) + 99) // 100] AS p99_success_ms
    FROM agent_logs_clean
    WHERE execution_status = 'success'
    GROUP BY 1
)
SELECT limits.*, coalesce(runs, 0) AS success_runs, p99_success_ms, 1 - p99_success_ms / limit_ms AS headroom
FROM limits LEFT JOIN successes USING (agent_id)
