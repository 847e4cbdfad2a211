SELECT agent_id, count(*) AS metered_runs, sum(tokens)::BIGINT AS total_tokens,
    coalesce(sum(tokens) FILTER (execution_status != 'success'), 0)::BIGINT AS wasted_tokens,
    total_tokens / nullif(count(*) FILTER (execution_status = 'success'), 0) AS tokens_per_success,
    avg(cached::INTEGER) AS cache_hit_rate
FROM ({{wide_records}})
WHERE tokens IS NOT NULL
GROUP BY 1
