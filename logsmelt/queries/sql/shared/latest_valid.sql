-- The latest valid row of each record in `checked`, in the columns of silver.
SELECT record_id, agent_id, execution_status, duration_ms, raw_payload, source_file, ingested_at
FROM checked
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC, source_file) = 1
