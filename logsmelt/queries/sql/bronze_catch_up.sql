-- Every stored load read its file whole, so bronze has seen as many copies of a line as its fullest load had.
WITH loads AS (SELECT source_file, raw_payload, ingested_at, count(*) AS copies FROM agent_logs_raw GROUP BY ALL),
seen AS (SELECT source_file, raw_payload, max(copies) AS copies FROM loads GROUP BY ALL)
SELECT raw_payload, source_file, 'ai_agent_logs' AS source_system
FROM ({{landed_lines}}) LEFT JOIN seen USING (source_file, raw_payload)
QUALIFY row_number() OVER (PARTITION BY source_file, raw_payload) > coalesce(copies, 0)
