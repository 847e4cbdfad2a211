WITH lines AS ({{landed_lines}}),
checked AS ({{checked_lines}})
SELECT source_file, count(*) AS total_lines, count(*) FILTER (NOT is_valid) AS invalid_lines,
    4 * invalid_lines > total_lines AS held,
    CASE WHEN held THEN 0 ELSE count(DISTINCT raw_payload) FILTER (is_valid) END AS silver_rows,
    count(DISTINCT raw_payload) FILTER (NOT is_valid) AS quarantine_rows
FROM checked
GROUP BY 1
