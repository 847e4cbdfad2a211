SELECT agent_id, (row_number() OVER (PARTITION BY agent_id ORDER BY duration_ms DESC, record_id))::INTEGER AS slow_rank,
    record_id, execution_status, duration_ms, source_file, ingested_at, raw_payload
FROM agent_logs_clean
QUALIFY slow_rank <= 5
