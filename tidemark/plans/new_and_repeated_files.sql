-- Per run and source: first deliveries of a path versus repeated ones.
WITH f AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.source_name, f.file_path
                                 ORDER BY r.job_trigger_time, r.run_id, f.arrived_at, f.file_id) = 1 AS first
  FROM source_files f JOIN load_runs r USING (run_id))
SELECT run_id, source_name, count(*)::BIGINT AS files, count(*) FILTER (WHERE first)::BIGINT AS new_files,
       count(*) FILTER (WHERE NOT first)::BIGINT AS repeated_files
FROM f GROUP BY ALL
