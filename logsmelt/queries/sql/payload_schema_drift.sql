WITH lines AS (SELECT * FROM agent_logs_raw),
checked AS ({{checked_lines}}),
entries AS (
    SELECT source_file, ingested_at, unnest(json_keys(object)) AS key_name, unnest(json_extract(object, '$.*')) AS value
    FROM checked
),
typed AS (
    SELECT *, CASE
        WHEN coalesce(json_type(value), 'NULL') = 'NULL' THEN 'null'
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(json_type(value))
        WHEN regexp_full_match(value::VARCHAR, '-?[0-9]+') THEN 'integer'
        ELSE 'decimal'
    END AS value_type
    FROM entries
)
SELECT key_name, value_type,
    (key_name, value_type) IN (('agent', 'string'), ('status', 'string'), ('duration_ms', 'integer')) AS declared,
    count(*) AS row_count, count(DISTINCT source_file) AS source_files,
    min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM typed
GROUP BY 1, 2
