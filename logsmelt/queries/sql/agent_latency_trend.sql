WITH runs AS (
    SELECT agent_id, ln(1 + greatest(duration_ms, 0)::DOUBLE) AS y,
        ingested_at::DATE - min(ingested_at::DATE) OVER (PARTITION BY agent_id) AS x
    FROM agent_logs_clean WHERE execution_status = 'success'
)
SELECT agent_id, count(*) AS success_runs, regr_intercept(y, x) AS intercept,
    CASE WHEN min(y) = max(y) THEN 0 ELSE regr_slope(y, x) END AS slope_per_day,
    CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM runs
GROUP BY 1
HAVING count(*) >= 20 AND count(DISTINCT x) >= 3
