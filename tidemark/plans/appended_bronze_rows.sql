-- DeltaLoad flows: every batch, appended without deduplication.
WITH recs AS (SELECT *, row_number() OVER () AS fid FROM (SELECT DISTINCT * FROM flow_registry)),
fl AS (
  SELECT r.fid, r.initial_load, lower(r.raw_target_table) AS raw_table, f.file_id, f.run_id, f.arrived_at, f.header,
         lr.job_trigger_time
  FROM recs r JOIN source_files f USING (source_name) JOIN load_runs lr USING (run_id)),
ln AS (SELECT fl.*, l.* EXCLUDE (file_id) FROM fl JOIN landed_rows l USING (file_id)),
b AS (
  SELECT fid, run_id, job_trigger_time, initial_load,
         row_number() OVER (PARTITION BY fid ORDER BY job_trigger_time, run_id) AS seq
  FROM (SELECT DISTINCT fid, run_id, job_trigger_time, initial_load FROM ln))
SELECT raw_table, run_id, invoice_no, customer_id, category, quantity, price, invoice_date, shopping_mall, payment_method, Effective_TimeStamp
FROM ln WHERE initial_load = 'DeltaLoad'
