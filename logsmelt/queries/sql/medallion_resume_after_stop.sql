WITH lines AS ({{landed_lines}}),
checked AS ({{checked_lines}})
SELECT source_file, count(*) AS bronze_rows,
    count(DISTINCT raw_payload) FILTER (NOT is_valid) AS quarantine_rows,
    CASE WHEN ({{gate_passes}}) THEN count(DISTINCT raw_payload) FILTER (is_valid) ELSE 0 END AS silver_rows
FROM checked
GROUP BY 1
