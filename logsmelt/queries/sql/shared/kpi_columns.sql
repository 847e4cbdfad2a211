-- The gold figures of a group of runs. Quotients are rounded half up in whole numbers.
count(*) AS total_runs,
count(*) FILTER (execution_status = 'success') AS success_runs,
((200 * success_runs + total_runs) // (2 * total_runs))::DOUBLE / 100 AS success_rate,
((200 * sum(duration_ms) + total_runs) // (2 * total_runs))::DOUBLE / 100 AS avg_duration_ms,
list_sort(list(duration_ms))[(95 * count(*) + 99) // 100] AS p95_duration_ms,
max(duration_ms) AS max_duration_ms
