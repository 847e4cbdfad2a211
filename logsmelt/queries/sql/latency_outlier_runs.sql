WITH runs AS (SELECT record_id, agent_id, duration_ms FROM agent_logs_clean WHERE execution_status = 'success'),
medians AS (
    SELECT agent_id, list_sort(list(duration_ms))[(count(*) + 1) // 2] AS median_ms
    FROM runs GROUP BY 1 HAVING count(*) >= 20
),
spreads AS (
    SELECT agent_id, median_ms, list_sort(list(abs(duration_ms::BIGINT - median_ms)))[(count(*) + 1) // 2] AS mad_ms
    FROM runs JOIN medians USING (agent_id) GROUP BY 1, 2
)
SELECT record_id, agent_id, duration_ms, median_ms, mad_ms, (duration_ms::BIGINT - median_ms) / greatest(mad_ms, 1) AS score
FROM runs JOIN spreads USING (agent_id)
WHERE score > 10
