WITH lines AS (SELECT * FROM agent_logs_raw),
checked AS ({{checked_lines}}),
admitted AS (SELECT * FROM ({{latest_valid}}) WHERE ({{gate_passes}}))
SELECT * FROM admitted
UNION ALL BY NAME
SELECT * FROM agent_logs_clean ANTI JOIN admitted USING (record_id)
