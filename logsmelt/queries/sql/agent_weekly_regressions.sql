WITH weeks AS (
    SELECT agent_id, date_trunc('week', ingested_at)::DATE AS week_start, count(*) AS runs,
        count(*) FILTER (execution_status = 'success') AS successes,
        list_sort(list(duration_ms))[(95 * count(*) + 99) // 100] AS p95_ms
    FROM agent_logs_clean GROUP BY 1, 2 HAVING runs >= 10
)
SELECT this.agent_id, this.week_start, this.runs, prior.runs AS previous_runs,
    this.successes / this.runs AS success_rate, prior.successes / prior.runs AS previous_success_rate,
    this.p95_ms, prior.p95_ms AS previous_p95_ms,
    20 * (prior.successes * this.runs - this.successes * prior.runs) > this.runs * prior.runs AS less_reliable,
    2 * this.p95_ms::BIGINT > 3 * prior.p95_ms::BIGINT AS slower
FROM weeks AS this JOIN weeks AS prior ON prior.agent_id = this.agent_id AND prior.week_start = this.week_start - 7
