SELECT raw_payload, source_file, 'ai_agent_logs' AS source_system FROM ({{landed_lines}})
