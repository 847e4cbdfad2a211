WITH RECURSIVE contents AS (SELECT DISTINCT source_file, raw_payload FROM agent_logs_raw),
sized AS (SELECT *, count(*) OVER (PARTITION BY source_file) AS distinct_lines FROM contents),
links AS (
    SELECT one.source_file, other.source_file AS linked_file
    FROM sized AS one JOIN sized AS other USING (raw_payload)
    GROUP BY 1, 2, one.distinct_lines, other.distinct_lines
    HAVING 5 * count(*) >= 3 * (one.distinct_lines + other.distinct_lines - count(*))
),
reachable(source_file, linked_file) AS (
    SELECT * FROM links
    UNION
    SELECT reachable.source_file, links.linked_file FROM reachable JOIN links ON links.source_file = reachable.linked_file
),
grouped AS (SELECT source_file, min(linked_file) AS group_file FROM reachable GROUP BY 1)
SELECT source_file, distinct_lines, group_file, count(*) OVER (PARTITION BY group_file) AS group_files
FROM grouped JOIN (SELECT DISTINCT source_file, distinct_lines FROM sized) USING (source_file)
