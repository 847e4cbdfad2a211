WITH lines AS (SELECT * FROM agent_logs_raw),
checked AS ({{checked_lines}})
SELECT source_system,
    CASE
        WHEN regexp_full_match(raw_payload, '[ \t\r\n]*') THEN 'blank'
        WHEN NOT regexp_matches(raw_payload, '^[ \t\r\n]*\{') THEN 'not_object'
        WHEN object IS NULL THEN 'broken_json'
        WHEN agent_id IS NULL THEN 'agent_missing'
        WHEN replace(agent_id, ' ', '') = '' THEN 'agent_blank'
        WHEN execution_status IS NULL THEN 'status_missing'
        WHEN execution_status NOT IN ('success', 'failed', 'timeout') THEN 'status_unknown'
        WHEN coalesce(json_type(object, '$.duration_ms'), 'NULL') = 'NULL' THEN 'duration_missing'
        WHEN duration_ms IS NULL THEN 'duration_not_int'
        ELSE 'duration_negative'
    END AS cause,
    count(*) AS row_count, count(DISTINCT source_file) AS source_files,
    min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM checked
WHERE NOT is_valid
GROUP BY 1, 2
