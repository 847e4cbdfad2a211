WITH lines AS (SELECT * FROM agent_logs_raw),
checked AS ({{checked_lines}}),
incoming AS ({{latest_valid}}),
runs AS (SELECT * FROM incoming UNION ALL BY NAME SELECT * FROM agent_logs_clean ANTI JOIN incoming USING (record_id)),
gold AS (SELECT agent_id, {{kpi_columns}} FROM runs GROUP BY 1)
SELECT gold.*, (SELECT count(*) FROM agent_logs_clean AS stored WHERE stored.agent_id = gold.agent_id) AS previous_runs
FROM gold
