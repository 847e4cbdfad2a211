WITH lines AS (SELECT * FROM agent_logs_raw),
checked AS ({{checked_lines}})
SELECT incoming.record_id,
    CASE
        WHEN stored.record_id IS NULL THEN 'insert'
        WHEN stored.agent_id = incoming.agent_id AND stored.execution_status = incoming.execution_status
            AND stored.duration_ms = incoming.duration_ms AND stored.raw_payload = incoming.raw_payload
            AND stored.source_file = incoming.source_file AND stored.ingested_at = incoming.ingested_at THEN 'unchanged'
        ELSE 'update'
    END AS change_type,
    incoming.agent_id, stored.ingested_at AS old_ingested_at, incoming.ingested_at AS new_ingested_at
FROM ({{latest_valid}}) AS incoming
LEFT JOIN agent_logs_clean AS stored ON stored.record_id = incoming.record_id
