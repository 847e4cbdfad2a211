WITH lines AS (SELECT * FROM agent_logs_raw),
checked AS ({{checked_lines}})
SELECT * FROM ({{latest_valid}}) WHERE ({{gate_passes}})
