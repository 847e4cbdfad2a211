SELECT agent_id, count(*) AS row_count, sum(duration_ms)::BIGINT AS total_duration_ms,
    sum(strlen(raw_payload))::BIGINT AS payload_bytes,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM agent_logs_clean
GROUP BY 1
