-- The valid records of bronze with the optional fields that newer producers send.
WITH lines AS (SELECT * FROM agent_logs_raw),
checked AS ({{checked_lines}})
SELECT *,
    json_extract_string(raw_payload, '$.trace') AS trace_id,
    json_extract_string(raw_payload, '$.error') AS error_text,
    CASE WHEN json_type(raw_payload, '$.usage.tokens') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(raw_payload, '$.usage.tokens') AS INTEGER) END AS tokens,
    CASE WHEN json_type(raw_payload, '$.cached') = 'BOOLEAN'
        THEN json_extract_string(raw_payload, '$.cached') = 'true' END AS cached
FROM ({{latest_valid}})
