SELECT regexp_replace(raw_payload, '[0-9]+', '#', 'g') AS line_shape, count(*) AS estimated_rows
FROM agent_logs_quarantine
GROUP BY 1
HAVING 200 * count(*) >= (SELECT count(*) FROM agent_logs_quarantine)
