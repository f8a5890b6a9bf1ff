-- Accepted flows' bronze after all runs: all batches, the last batch, or the first batch.
WITH recs0 AS (SELECT DISTINCT * FROM flow_registry),
recs AS (
  SELECT *, row_number() OVER () AS fid FROM recs0 r
  WHERE coalesce(lower(trim(run_flag)) NOT IN ('false', 'n', 'no', '0'), true)
    AND initial_load IN ('FullLoad', 'DeltaLoad', 'none') AND coalesce(len(silver_schema), 0) > 0
    AND (SELECT count(*) FROM recs0 o WHERE lower(o.silver_target_schema || '.' || o.silver_target_table)
                                          = lower(r.silver_target_schema || '.' || r.silver_target_table)) = 1),
fl AS (
  SELECT r.fid, r.initial_load, lower(r.raw_target_table) AS raw_table, f.file_id, f.run_id, f.arrived_at, f.header,
         lr.job_trigger_time
  FROM recs r JOIN source_files f USING (source_name) JOIN load_runs lr USING (run_id)),
ln AS (SELECT fl.*, l.* EXCLUDE (file_id) FROM fl JOIN landed_rows l USING (file_id)),
b AS (
  SELECT fid, run_id, job_trigger_time, initial_load,
         row_number() OVER (PARTITION BY fid ORDER BY job_trigger_time, run_id) AS seq
  FROM (SELECT DISTINCT fid, run_id, job_trigger_time, initial_load FROM ln)),
v AS (
  SELECT *, CASE WHEN seq = 1 OR initial_load IN ('FullLoad', 'DeltaLoad')
            THEN sum(CASE WHEN seq = 1 OR initial_load IN ('FullLoad', 'DeltaLoad') THEN 1 ELSE 0 END)
                 OVER (PARTITION BY fid ORDER BY seq) END AS version
  FROM b),
vl AS (SELECT ln.*, v.seq, v.version, max(v.version) OVER (PARTITION BY ln.fid) AS last_version
       FROM ln JOIN v USING (fid, run_id) WHERE v.version IS NOT NULL)
SELECT raw_table, invoice_no, customer_id, category, quantity, price, invoice_date, shopping_mall, payment_method, Effective_TimeStamp
FROM vl WHERE initial_load = 'DeltaLoad' OR version = last_version
