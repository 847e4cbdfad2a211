WITH RECURSIVE passes(agent_id, pass_no, kept) AS (
    SELECT agent_id, 0, list(duration_ms::HUGEINT) FROM agent_logs_clean WHERE execution_status = 'success' GROUP BY 1
    UNION ALL
    SELECT agent_id, pass_no + 1,
        list_filter(kept, lambda ms: (n * ms - total) * (n * ms - total) <= 9 * (n * squares - total * total)) AS remaining
    FROM (
        SELECT *, len(kept) AS n, list_sum(kept) AS total, list_sum(list_transform(kept, lambda ms: ms * ms)) AS squares
        FROM passes WHERE pass_no < 10
    )
    WHERE len(remaining) < n
)
SELECT agent_id, max(len(kept)) OVER (PARTITION BY agent_id) AS success_runs, len(kept) AS kept_runs, pass_no AS rounds,
    list_avg(kept) AS mean_ms, list_stddev_pop(kept::DOUBLE[]) AS stddev_ms, list_max(kept)::INTEGER AS max_kept_ms
FROM passes
QUALIFY pass_no = max(pass_no) OVER (PARTITION BY agent_id)
