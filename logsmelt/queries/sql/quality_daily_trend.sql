WITH lines AS (SELECT * FROM agent_logs_raw),
checked AS ({{checked_lines}}),
days AS (
    SELECT ingested_at::DATE AS ingest_date, count(*) AS total_rows, count(*) FILTER (NOT is_valid) AS invalid_rows
    FROM checked GROUP BY 1
)
SELECT *, invalid_rows / total_rows AS day_ratio,
    sum(invalid_rows) OVER so_far / sum(total_rows) OVER so_far AS running_ratio,
    day_ratio > 0.25 AND running_ratio <= 0.25 AS hidden_breach
FROM days
WINDOW so_far AS (ORDER BY ingest_date)
