WITH agents AS (
    SELECT agent_id, list(duration_ms) AS durations, [100, 250, 500, 1000, 2500, 5000, 10000, 30000, 60000] AS edges
    FROM agent_logs_clean GROUP BY 1
),
bucketed AS (
    SELECT agent_id, edges, list_transform(durations, lambda ms: len(list_filter(edges, lambda edge: edge <= ms))) AS buckets
    FROM agents
)
SELECT agent_id, bucket::INTEGER AS bucket, edges[bucket + 1] AS upper_ms,
    len(list_filter(buckets, lambda own: own = bucket)) AS runs,
    len(list_filter(buckets, lambda own: own <= bucket)) / len(buckets) AS cumulative_share
FROM (SELECT *, unnest(range(10)) AS bucket FROM bucketed)
