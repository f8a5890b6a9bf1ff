-- Each bronze table's columns in order of first appearance (case-insensitive names).
WITH recs AS (SELECT *, row_number() OVER () AS fid FROM (SELECT DISTINCT * FROM flow_registry)),
fl AS (
  SELECT r.fid, r.initial_load, lower(r.raw_target_table) AS raw_table, f.file_id, f.run_id, f.arrived_at, f.header,
         lr.job_trigger_time
  FROM recs r JOIN source_files f USING (source_name) JOIN load_runs lr USING (run_id)),
firstrun AS (
  SELECT fl.fid, min((fl.job_trigger_time, fl.run_id)) AS fk
  FROM fl WHERE EXISTS (SELECT 1 FROM landed_rows l WHERE l.file_id = fl.file_id) GROUP BY fl.fid),
counted AS (
  SELECT fl.* FROM fl JOIN firstrun USING (fid)
  WHERE (fl.job_trigger_time, fl.run_id) = fk
     OR ((fl.job_trigger_time, fl.run_id) > fk AND fl.initial_load IN ('FullLoad', 'DeltaLoad'))),
names AS (
  SELECT fid, raw_table, run_id, job_trigger_time, arrived_at, file_id,
         unnest(string_split(header, ',')) AS name, generate_subscripts(string_split(header, ','), 1) AS pos
  FROM counted),
firsts AS (
  SELECT * FROM names
  QUALIFY row_number() OVER (PARTITION BY fid, lower(name)
                             ORDER BY job_trigger_time, run_id, arrived_at, file_id, pos) = 1)
SELECT raw_table, name AS column_name,
       (row_number() OVER (PARTITION BY fid ORDER BY job_trigger_time, run_id, arrived_at, file_id, pos))::INTEGER AS position,
       run_id AS first_run_id
FROM firsts
