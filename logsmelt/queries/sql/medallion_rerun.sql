WITH lines AS ({{landed_lines}}),
checked AS ({{checked_lines}}),
dated AS (SELECT *, min(modified_at) OVER (PARTITION BY source_file) < '2025-04-30' AS is_early FROM checked),
seen AS (
    SELECT run_no, count(record_id) AS bronze_rows,
        count(DISTINCT record_id) FILTER (is_valid) AS valid_records,
        count(DISTINCT record_id) FILTER (NOT is_valid) AS quarantine_rows,
        count(DISTINCT agent_id) FILTER (is_valid) AS agents,
        4 * count(*) FILTER (NOT is_valid) <= count(record_id) AS passes
    FROM (VALUES (1), (2), (3)) AS runs(run_no) LEFT JOIN dated ON is_early OR run_no > 1
    GROUP BY 1
)
SELECT run_no, bronze_rows,
    max(CASE WHEN passes THEN valid_records ELSE 0 END) OVER so_far AS silver_rows,
    quarantine_rows,
    max(CASE WHEN passes THEN agents ELSE 0 END) OVER so_far AS gold_rows,
    silver_rows AS gold_total_runs
FROM seen
WINDOW so_far AS (ORDER BY run_no)
