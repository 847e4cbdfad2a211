WITH days AS (SELECT DISTINCT agent_id, ingested_at::DATE AS day FROM agent_logs_clean),
gaps AS (SELECT *, lead(day) OVER (PARTITION BY agent_id ORDER BY day) - day - 1 AS gap, max(day) OVER () AS today FROM days)
SELECT agent_id, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS active_days,
    coalesce(max(gap), 0)::INTEGER AS longest_gap_days, (today - last_day)::INTEGER AS silent_days,
    CASE WHEN silent_days >= 7 THEN 'silent' WHEN today - first_day < 7 THEN 'new' ELSE 'active' END AS agent_state
FROM gaps
GROUP BY agent_id, today
