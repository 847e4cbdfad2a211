WITH lines AS (SELECT * FROM agent_logs_raw WHERE ingested_at::DATE BETWEEN '2025-04-07' AND '2025-04-20'),
checked AS ({{checked_lines}}),
later AS (
    SELECT * FROM ({{latest_valid}}) AS incoming
    ANTI JOIN agent_logs_clean AS stored
        ON stored.record_id = incoming.record_id AND stored.ingested_at >= incoming.ingested_at
)
SELECT * FROM later
UNION ALL BY NAME
SELECT * FROM agent_logs_clean ANTI JOIN later USING (record_id)
