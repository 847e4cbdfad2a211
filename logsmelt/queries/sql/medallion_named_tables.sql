WITH lines AS ({{landed_lines}}),
checked AS ({{checked_lines}}),
dated AS (SELECT *, IF(min(modified_at) OVER (PARTITION BY source_file) < '2025-04-30', 1, 2) AS delivery FROM checked),
gates AS (
    SELECT run_no, 4 * count(*) FILTER (NOT is_valid) <= count(record_id) AS passes
    FROM (VALUES (1), (2)) AS runs(run_no) LEFT JOIN dated ON delivery <= run_no
    GROUP BY 1
),
runs AS (SELECT run_no, max(IF(passes, run_no, 0)) OVER (ORDER BY run_no) AS admitted FROM gates),
seen AS (SELECT *, is_valid AND delivery <= admitted AS in_silver FROM runs JOIN dated ON delivery <= run_no)
SELECT run_no, agent_id,
    count(DISTINCT record_id) FILTER (in_silver) AS total_runs,
    count(DISTINCT record_id) FILTER (in_silver AND execution_status = 'success') AS success_runs,
    max(duration_ms) FILTER (in_silver) AS max_duration_ms,
    total_runs AS silver_rows,
    count(DISTINCT record_id) FILTER (NOT is_valid) AS quarantine_rows,
    count(*) FILTER (in_silver) AS bronze_rows
FROM seen
GROUP BY 1, 2
HAVING total_runs > 0
