WITH lines AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM agent_logs_raw AS bronze
        WHERE bronze.source_file = landing_lines.source_file AND bronze.raw_payload = landing_lines.line_text
    ) AS is_missing
    FROM landing_lines
),
files AS (
    SELECT source_file, count(*) AS line_count, count(*) FILTER (is_missing) AS missing_lines, max(modified_at) AS modified_at
    FROM lines GROUP BY 1
),
ingests AS (SELECT source_file, max(ingested_at) AS last_ingested_at FROM agent_logs_raw GROUP BY 1)
SELECT source_file,
    CASE WHEN last_ingested_at IS NULL THEN 'new' WHEN missing_lines > 0 THEN 'changed' ELSE 'ingested' END AS file_state,
    line_count, missing_lines, modified_at, last_ingested_at
FROM files LEFT JOIN ingests USING (source_file)
