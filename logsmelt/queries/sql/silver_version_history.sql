WITH lines AS (SELECT * FROM agent_logs_raw),
checked AS ({{checked_lines}}),
loads AS (
    SELECT 0 AS load_no, record_id, ingested_at FROM agent_logs_clean
    UNION ALL
    SELECT CASE WHEN ingested_at < '2025-04-21' THEN 1 ELSE 2 END, record_id, ingested_at FROM checked WHERE is_valid
),
versions(version_no, last_load) AS (VALUES (0, 0), (1, 1), (2, 2), (3, 1)),
contents AS (
    SELECT version_no, record_id, ingested_at
    FROM versions JOIN loads ON load_no <= last_load
    QUALIFY row_number() OVER (PARTITION BY version_no, record_id ORDER BY load_no DESC, ingested_at DESC) = 1
),
compared AS (
    SELECT version_no, contents.ingested_at AS time_now, earlier.ingested_at AS time_before
    FROM contents
    FULL JOIN (SELECT * REPLACE (version_no + 1 AS version_no) FROM contents) AS earlier USING (version_no, record_id)
)
SELECT version_no, count(time_now) AS row_count,
    count(time_now) FILTER (time_before IS NULL AND version_no > 0) AS added_rows,
    count(time_before) FILTER (time_now IS NULL) AS removed_rows,
    count(*) FILTER (time_before <> time_now) AS retimed_rows,
    max(time_now) AS last_ingested_at
FROM versions LEFT JOIN compared USING (version_no)
GROUP BY 1
