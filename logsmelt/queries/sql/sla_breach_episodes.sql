WITH breaches AS (
    SELECT agent_id, ingested_at::DATE AS day, count(*) AS runs, count(*) FILTER (duration_ms > 10000) AS slow_runs,
        list_sort(list(duration_ms))[(95 * count(*) + 99) // 100] AS p95_ms
    FROM agent_logs_clean GROUP BY 1, 2 HAVING p95_ms > 10000
),
marked AS (SELECT *, day - 1 IS DISTINCT FROM lag(day) OVER (PARTITION BY agent_id ORDER BY day) AS starts FROM breaches),
dated AS (SELECT *, max(day) FILTER (starts) OVER (PARTITION BY agent_id ORDER BY day) AS first_day FROM marked)
SELECT agent_id, first_day, max(day) AS last_day, count(*)::INTEGER AS breach_days, sum(runs)::BIGINT AS runs,
    sum(slow_runs)::BIGINT AS slow_runs, max(p95_ms) AS worst_p95_ms
FROM dated
GROUP BY 1, 2
