-- Per accepted bronze table: feed inserts and deletes against the table's rows, as multisets.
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
       FROM ln JOIN v USING (fid, run_id) WHERE v.version IS NOT NULL),
feed AS (
  SELECT raw_table, version AS _commit_version, 'insert' AS _change_type, invoice_no, customer_id, category, quantity, price, invoice_date, shopping_mall, payment_method, Effective_TimeStamp FROM vl
UNION ALL
SELECT vl.raw_table, nv.version, 'delete', vl.invoice_no, vl.customer_id, vl.category, vl.quantity, vl.price, vl.invoice_date, vl.shopping_mall, vl.payment_method, vl.Effective_TimeStamp
FROM vl JOIN v nv ON nv.fid = vl.fid AND nv.version = vl.version + 1 AND nv.seq > 1 AND nv.initial_load = 'FullLoad'
),
bronze AS (
SELECT raw_table, invoice_no, customer_id, category, quantity, price, invoice_date, shopping_mall, payment_method, Effective_TimeStamp
FROM vl WHERE initial_load = 'DeltaLoad' OR version = last_version
),
net AS (SELECT raw_table, invoice_no, customer_id, category, quantity, price, invoice_date, shopping_mall, payment_method, Effective_TimeStamp, sum(CASE WHEN _change_type = 'insert' THEN 1 ELSE -1 END) AS n
        FROM feed GROUP BY ALL),
held AS (SELECT raw_table, invoice_no, customer_id, category, quantity, price, invoice_date, shopping_mall, payment_method, Effective_TimeStamp, count(*) AS n FROM bronze GROUP BY ALL),
cmp AS (SELECT coalesce(net.raw_table, held.raw_table) AS raw_table,
               coalesce(net.n, 0) <> coalesce(held.n, 0) AS off
        FROM net FULL OUTER JOIN held ON net.raw_table IS NOT DISTINCT FROM held.raw_table
          AND net.invoice_no IS NOT DISTINCT FROM held.invoice_no AND net.customer_id IS NOT DISTINCT FROM held.customer_id AND net.category IS NOT DISTINCT FROM held.category AND net.quantity IS NOT DISTINCT FROM held.quantity AND net.price IS NOT DISTINCT FROM held.price AND net.invoice_date IS NOT DISTINCT FROM held.invoice_date AND net.shopping_mall IS NOT DISTINCT FROM held.shopping_mall AND net.payment_method IS NOT DISTINCT FROM held.payment_method AND net.Effective_TimeStamp IS NOT DISTINCT FROM held.Effective_TimeStamp),
counts AS (SELECT raw_table, count(*) FILTER (WHERE _change_type = 'insert') AS inserts,
                  count(*) FILTER (WHERE _change_type = 'delete') AS deletes,
                  count(DISTINCT _commit_version) AS versions FROM feed GROUP BY raw_table),
rows AS (SELECT raw_table, count(*) AS bronze_rows FROM bronze GROUP BY raw_table)
SELECT counts.raw_table, counts.inserts::BIGINT AS inserts, counts.deletes::BIGINT AS deletes,
       rows.bronze_rows::BIGINT AS bronze_rows, counts.versions::BIGINT AS versions,
       NOT coalesce((SELECT bool_or(off) FROM cmp WHERE cmp.raw_table = counts.raw_table), false) AS balanced
FROM counts JOIN rows USING (raw_table)
