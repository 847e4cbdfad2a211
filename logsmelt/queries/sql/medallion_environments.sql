WITH lines AS ({{landed_lines}}),
checked AS ({{checked_lines}}),
admitted AS (SELECT * FROM checked WHERE is_valid AND ({{gate_passes}})),
dev(table_name, row_count) AS (
    SELECT 'bronze.agent_logs_raw', count(*) FROM checked
    UNION ALL SELECT 'silver.agent_logs_clean', count(DISTINCT record_id) FROM admitted
    UNION ALL SELECT 'silver.agent_logs_quarantine', count(DISTINCT record_id) FROM checked WHERE NOT is_valid
    UNION ALL SELECT 'gold.agent_performance', count(DISTINCT agent_id) FROM admitted
)
SELECT 'dev' AS environment, table_name, row_count FROM dev
UNION ALL
SELECT 'prod', table_name, 0 FROM dev
