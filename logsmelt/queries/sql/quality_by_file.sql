WITH lines AS (SELECT * FROM agent_logs_raw),
checked AS ({{checked_lines}}),
loads AS (
    SELECT source_file, ingested_at, count(*) AS total_rows, count(*) FILTER (NOT is_valid) AS invalid_rows
    FROM checked GROUP BY 1, 2
),
top_rules AS (
    SELECT source_file, ingested_at, rule AS top_rule
    FROM (SELECT source_file, ingested_at, unnest(dq_failed_rules) AS rule FROM checked)
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY source_file, ingested_at
        ORDER BY count(*) DESC,
            list_position(['valid_json', 'agent_id_present', 'status_in_vocabulary', 'duration_non_negative'], rule)
    ) = 1
)
SELECT loads.*, invalid_rows / total_rows AS quarantine_ratio, 4 * invalid_rows > total_rows AS over_threshold, top_rule
FROM loads LEFT JOIN top_rules USING (source_file, ingested_at)
