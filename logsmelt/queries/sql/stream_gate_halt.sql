WITH lines AS (SELECT * FROM agent_logs_raw),
streamed AS ({{checked_lines}}),
bad_days AS (SELECT ingested_at::DATE AS day FROM streamed GROUP BY 1 HAVING 4 * count(*) FILTER (NOT is_valid) > count(*)),
checked AS (SELECT * FROM streamed WHERE ingested_at::DATE < (SELECT coalesce(min(day), DATE 'infinity') FROM bad_days))
{{latest_valid}}
