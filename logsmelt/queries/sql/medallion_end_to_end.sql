WITH lines AS ({{landed_lines}}),
checked AS ({{checked_lines}}),
runs AS (SELECT DISTINCT record_id, agent_id, execution_status, duration_ms FROM checked WHERE is_valid)
SELECT agent_id, {{kpi_columns}} FROM runs WHERE ({{gate_passes}}) GROUP BY 1
