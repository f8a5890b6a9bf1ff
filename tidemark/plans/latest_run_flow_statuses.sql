-- Status of every distinct registry record at the latest run, with the lines it reads.
WITH recs AS (SELECT DISTINCT * FROM flow_registry),
n AS (SELECT *, lower(silver_target_schema || '.' || silver_target_table) AS silver_table,
             count(*) OVER (PARTITION BY lower(silver_target_schema || '.' || silver_target_table)) AS targets
      FROM recs),
run AS (SELECT run_id FROM load_runs ORDER BY job_trigger_time DESC, run_id DESC LIMIT 1),
lines AS (SELECT f.source_name, count(*) AS c FROM landed_rows l JOIN source_files f USING (file_id)
          WHERE f.run_id = (SELECT run_id FROM run) GROUP BY f.source_name),
s AS (
  SELECT n.*, CASE
      WHEN lower(trim(run_flag)) IN ('false', 'n', 'no', '0') THEN 'skipped'
      WHEN targets > 1 OR coalesce(len(primary_keys), 0) = 0 OR coalesce(len(silver_schema), 0) = 0
           OR initial_load IS NULL OR initial_load NOT IN ('FullLoad', 'DeltaLoad', 'none') THEN 'failed'
      ELSE 'succeeded' END AS status
  FROM n)
SELECT (SELECT run_id FROM run) AS run_id, s.source_name, s.silver_table, s.status,
       CASE WHEN s.status = 'succeeded' THEN coalesce(lines.c, 0)::BIGINT END AS rows_read,
       CASE WHEN s.status = 'failed' THEN 'rejected: ' || array_to_string(list_sort(list_filter([
           CASE WHEN targets > 1 THEN 'duplicate_target' END,
           CASE WHEN coalesce(len(primary_keys), 0) = 0 THEN 'no_keys' END,
           CASE WHEN coalesce(len(silver_schema), 0) = 0 THEN 'no_silver_schema' END,
           CASE WHEN initial_load IS NULL OR initial_load NOT IN ('FullLoad', 'DeltaLoad', 'none') THEN 'unknown_mode' END
         ], lambda x: x IS NOT NULL)), ', ') END AS error
FROM s LEFT JOIN lines ON lines.source_name = s.source_name
