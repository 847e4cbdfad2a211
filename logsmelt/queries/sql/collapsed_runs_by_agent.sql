WITH lines AS (SELECT * FROM agent_logs_raw),
checked AS ({{checked_lines}})
SELECT agent_id, count(*) AS valid_rows, count(DISTINCT (source_file, raw_payload)) AS records,
    count(DISTINCT (source_file, raw_payload, ingested_at)) - records AS reread_rows,
    valid_rows - records - reread_rows AS repeated_rows
FROM checked
WHERE is_valid
GROUP BY 1
