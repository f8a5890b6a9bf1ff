-- Verdict per distinct registry record with sorted reasons and derived layer paths.
WITH recs AS (SELECT DISTINCT * FROM flow_registry),
n AS (SELECT *, lower(silver_target_schema || '.' || silver_target_table) AS silver_table FROM recs),
r AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN count(*) OVER (PARTITION BY silver_table) > 1 THEN 'duplicate_target' END,
      CASE WHEN coalesce(len(list_filter(primary_keys, lambda x: x IS NOT NULL)), 0) = 0 THEN 'no_keys' END,
      CASE WHEN coalesce(len(silver_schema), 0) = 0 THEN 'no_silver_schema' END,
      CASE WHEN lower(trim(run_flag)) IN ('false', 'n', 'no', '0') THEN 'run_flag_off' END,
      CASE WHEN initial_load IS NULL OR initial_load NOT IN ('FullLoad', 'DeltaLoad', 'none') THEN 'unknown_mode' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM n)
SELECT source_name, silver_table,
       CASE WHEN len(list_filter(reasons, lambda x: x <> 'run_flag_off')) > 0 THEN 'reject'
            WHEN list_contains(reasons, 'run_flag_off') THEN 'skip' ELSE 'run' END AS verdict,
       reasons,
       '/lake/raw/' || lower(raw_target_schema) || '/' || lower(raw_target_table) AS raw_path,
       '/lake/silver/' || lower(silver_target_schema) || '/' || lower(silver_target_table) AS silver_path
FROM r
