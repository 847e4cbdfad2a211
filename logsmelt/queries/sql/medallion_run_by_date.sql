WITH lines AS (SELECT * FROM agent_logs_raw),
checked AS (
    SELECT * FROM ({{checked_lines}})
    WINDOW day AS (PARTITION BY ingested_at::DATE)
    QUALIFY 4 * count(*) FILTER (NOT is_valid) OVER day <= count(*) OVER day
),
runs AS (
    SELECT * FROM (SELECT *, 0 AS side FROM agent_logs_clean UNION ALL BY NAME SELECT *, 1 AS side FROM ({{latest_valid}}))
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC, side) = 1
)
SELECT agent_id, ingested_at::DATE AS ingest_date, {{kpi_columns}} FROM runs GROUP BY 1, 2
