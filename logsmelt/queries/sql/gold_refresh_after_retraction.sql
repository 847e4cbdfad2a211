WITH accepted AS (SELECT source_file, count(*) AS accepted FROM agent_logs_clean GROUP BY 1),
rejected AS (SELECT source_file, count(DISTINCT record_id) AS rejected FROM agent_logs_quarantine GROUP BY 1),
bad AS (SELECT source_file FROM accepted JOIN rejected USING (source_file) WHERE 4 * rejected > accepted + rejected),
gold AS (SELECT agent_id, {{kpi_columns}} FROM agent_logs_clean ANTI JOIN bad USING (source_file) GROUP BY 1)
SELECT gold.*, (SELECT count(*) FROM agent_logs_clean AS stored WHERE stored.agent_id = gold.agent_id) AS previous_runs
FROM gold
