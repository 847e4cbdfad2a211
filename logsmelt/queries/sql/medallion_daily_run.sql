WITH lines AS (
    SELECT raw_payload, source_file, ingested_at FROM agent_logs_raw
    UNION ALL
    SELECT raw_payload, source_file, TIMESTAMP 'infinity' FROM ({{landed_lines}})
),
checked AS ({{checked_lines}}),
incoming AS ({{latest_valid}}),
runs AS (SELECT * FROM incoming UNION ALL BY NAME SELECT * FROM agent_logs_clean ANTI JOIN incoming USING (record_id))
SELECT agent_id, {{kpi_columns}} FROM runs WHERE ({{gate_passes}}) GROUP BY 1
