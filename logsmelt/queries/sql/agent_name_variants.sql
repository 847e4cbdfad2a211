WITH agents AS (
    SELECT agent_id, lower(trim(nfc_normalize(agent_id), ' ')) AS folded_name, count(*) AS runs
    FROM agent_logs_clean GROUP BY 1
)
SELECT agent_id, folded_name, first_value(agent_id) OVER (alike ORDER BY runs DESC, agent_id) AS preferred_id, runs,
    (sum(runs) OVER alike)::BIGINT AS group_runs, count(*) OVER alike AS spellings
FROM agents
WINDOW alike AS (PARTITION BY folded_name)
QUALIFY spellings > 1
