WITH lines AS (SELECT * FROM agent_logs_raw),
checked AS (
    SELECT *, coalesce(
        execution_status IN ('success', 'failed', 'timeout', 'cancelled') AND duration_ms BETWEEN 0 AND 600000
            AND agent_id != '' AND agent_id NOT LIKE ' %' AND agent_id NOT LIKE '% ',
        false
    ) AS is_valid_then
    FROM ({{checked_lines}})
),
ratios AS (
    SELECT coalesce(avg((NOT is_valid)::INT), 0) AS ratio, coalesce(avg((NOT is_valid_then)::INT), 0) AS ratio_then
    FROM checked
),
-- Whether a record is in silver and in quarantine after each run. A tripped gate only adds to the quarantine.
places AS (
    SELECT DISTINCT record_id, agent_id,
        is_valid AND ratio <= 0.25 AS silver_1,
        IF(ratio_then <= 0.25, is_valid_then, silver_1) AS silver_2,
        IF(ratio <= 0.25, is_valid, silver_2) AS silver_3,
        NOT is_valid AS rejected_1,
        NOT is_valid_then OR ratio_then > 0.25 AND rejected_1 AS rejected_2,
        NOT is_valid OR ratio > 0.25 AND rejected_2 AS rejected_3,
        [false, silver_1, silver_2, silver_3] AS silver,
        [false, rejected_1, rejected_2, rejected_3] AS rejected
    FROM checked, ratios
),
runs AS (SELECT run_no, IF(run_no = 2, ratio_then, ratio) AS quarantine_ratio FROM (VALUES (1), (2), (3)) AS runs(run_no), ratios)
SELECT run_no, quarantine_ratio, quarantine_ratio > 0.25 AS gate_tripped,
    count(*) FILTER (rejected[run_no] AND NOT rejected[run_no + 1]) AS released_records,
    count(*) FILTER (silver[run_no] AND NOT silver[run_no + 1]) AS withdrawn_records,
    count(*) FILTER (silver[run_no + 1]) AS silver_rows,
    count(*) FILTER (rejected[run_no + 1]) AS quarantine_rows,
    count(DISTINCT agent_id) FILTER (silver[run_no + 1]) AS gold_rows,
    silver_rows AS gold_total_runs
FROM runs LEFT JOIN places ON true
GROUP BY 1, 2
