WITH lines AS (
    SELECT record_id AS stored_id, raw_payload, source_file, ingested_at
    FROM agent_logs_quarantine
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC, source_file, raw_payload) = 1
),
repaired AS (
    SELECT stored_id AS record_id, agent_id,
        translate(trim(execution_status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS execution_status,
        CASE json_type(object, '$.duration_ms')
            WHEN 'VARCHAR' THEN try_cast(regexp_extract(json_extract_string(object, '$.duration_ms'), '^[0-9]+$') AS INTEGER)
            WHEN 'DOUBLE' THEN try_cast(regexp_extract(object, '"duration_ms"\s*:\s*(-?[0-9]+)\.0+\s*[,}]', 1) AS INTEGER)
            ELSE duration_ms
        END AS duration_ms,
        raw_payload, source_file, ingested_at
    FROM ({{checked_lines}})
)
SELECT * FROM repaired
WHERE replace(agent_id, ' ', '') <> '' AND execution_status IN ('success', 'failed', 'timeout') AND duration_ms >= 0
