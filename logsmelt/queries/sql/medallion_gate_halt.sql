WITH lines AS ({{landed_lines}}),
checked AS ({{checked_lines}}),
incoming AS (SELECT DISTINCT record_id, agent_id FROM checked WHERE is_valid),
upserted AS (
    SELECT * FROM incoming
    UNION ALL
    SELECT record_id, agent_id FROM agent_logs_clean ANTI JOIN incoming USING (record_id)
),
verdict AS (
    SELECT count(*) FILTER (NOT is_valid) / greatest(count(*), 1) AS quarantine_ratio,
        50 * count(*) FILTER (NOT is_valid) > count(*) AS gate_tripped,
        count(*) AS bronze_rows,
        count(DISTINCT record_id) FILTER (NOT is_valid) AS quarantine_rows
    FROM checked
)
SELECT *,
    CASE WHEN gate_tripped THEN (SELECT count(*) FROM agent_logs_clean) ELSE (SELECT count(*) FROM upserted) END AS silver_rows,
    CASE WHEN gate_tripped THEN 0 ELSE (SELECT count(DISTINCT agent_id) FROM upserted) END AS gold_rows
FROM verdict
