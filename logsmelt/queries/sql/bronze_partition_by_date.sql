SELECT ingested_at::DATE AS ingest_date, count(*) AS row_count, count(DISTINCT source_file) AS source_files,
    sum(strlen(raw_payload))::BIGINT AS payload_bytes,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM agent_logs_raw
GROUP BY 1
