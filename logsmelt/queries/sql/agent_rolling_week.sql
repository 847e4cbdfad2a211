SELECT days.agent_id, ingest_date, count(*) AS runs_7d,
    count(*) FILTER (execution_status = 'success') / count(*) AS success_rate_7d,
    list_sort(list(duration_ms))[(95 * count(*) + 99) // 100] AS p95_ms_7d,
    count(*) FILTER (execution_status <> 'success') / count(*) / 0.05 AS budget_burn
FROM (SELECT DISTINCT agent_id, ingested_at::DATE AS ingest_date FROM agent_logs_clean) AS days
JOIN agent_logs_clean AS runs
    ON runs.agent_id = days.agent_id AND runs.ingested_at::DATE BETWEEN ingest_date - 6 AND ingest_date
GROUP BY 1, 2
