WITH unknown AS (
    SELECT execution_status, count(DISTINCT record_id) AS records, count(DISTINCT agent_id) AS agents,
        min(ingested_at) AS first_seen,
        -- levenshtein() counts bytes, so each character outside ASCII is made one byte that matches nothing.
        lower(regexp_replace(trim(execution_status, ' '), '[^\x00-\x7f]', '?', 'g')) AS tidied
    FROM agent_logs_quarantine
    WHERE execution_status NOT IN ('success', 'failed', 'timeout')
    GROUP BY 1
)
SELECT execution_status, records, agents, first_seen, (
    SELECT first(known ORDER BY levenshtein(tidied, known), known)
    FROM (VALUES ('success'), ('failed'), ('timeout')) AS vocabulary(known)
    WHERE levenshtein(tidied, known) <= 2
) AS suggested_status
FROM unknown
