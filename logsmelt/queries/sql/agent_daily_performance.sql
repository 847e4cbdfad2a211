SELECT agent_id, ingested_at::DATE AS ingest_date, {{kpi_columns}} FROM agent_logs_clean GROUP BY 1, 2
