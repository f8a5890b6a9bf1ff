-- Distinct registry records whose run flag does not switch them off.
SELECT source_name, lower(silver_target_schema || '.' || silver_target_table) AS silver_table, run_flag
FROM (SELECT DISTINCT * FROM flow_registry)
WHERE coalesce(lower(trim(run_flag)) NOT IN ('false', 'n', 'no', '0'), true)
