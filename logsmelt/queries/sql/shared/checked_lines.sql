-- The rows of `lines` with their parsed fields, record key and failed rules.
SELECT *, len(dq_failed_rules) = 0 AS is_valid
FROM (
    SELECT *, list_filter([
        CASE WHEN agent_id IS NULL THEN 'valid_json' END,
        CASE WHEN coalesce(replace(agent_id, ' ', ''), '') = '' THEN 'agent_id_present' END,
        CASE WHEN coalesce(execution_status, '') NOT IN ('success', 'failed', 'timeout') THEN 'status_in_vocabulary' END,
        CASE WHEN coalesce(duration_ms, -1) < 0 THEN 'duration_non_negative' END
    ], lambda rule: rule IS NOT NULL) AS dq_failed_rules
    FROM (
        SELECT *,
            json_extract_string(object, '$.agent') AS agent_id,
            json_extract_string(object, '$.status') AS execution_status,
            CASE WHEN json_type(object, '$.duration_ms') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(object, '$.duration_ms') AS INTEGER) END AS duration_ms,
            sha256(source_file || '||' || raw_payload) AS record_id
        FROM (
            SELECT *, CASE WHEN json_valid(raw_payload) AND regexp_matches(raw_payload, '^\s*\{') THEN raw_payload END AS object
            FROM lines
        )
    )
)
