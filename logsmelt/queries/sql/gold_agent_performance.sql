SELECT agent_id, {{kpi_columns}} FROM agent_logs_clean GROUP BY 1
