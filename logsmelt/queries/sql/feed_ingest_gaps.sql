SELECT source_system, ingested_at AS silent_since,
    lead(ingested_at) OVER (PARTITION BY source_system ORDER BY ingested_at) AS resumed_at,
    epoch(coalesce(resumed_at, max(ingested_at) OVER ()) - ingested_at) / 3600 AS silent_hours
FROM (SELECT DISTINCT source_system, ingested_at FROM agent_logs_raw)
QUALIFY silent_hours > 3
