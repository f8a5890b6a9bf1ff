-- Lines arriving after an earlier-arrived line of the same invoice carried a later time.
WITH r AS (
  SELECT r.file_id, r.line_no, f.source_name, f.arrived_at,
         try_cast(trim(r.invoice_no) AS BIGINT) AS invoice_no,
         CAST(try_cast(trim(r.Effective_TimeStamp) AS TIMESTAMP) AS TIMESTAMPTZ) AS ts
  FROM landed_rows r JOIN source_files f USING (file_id)
  WHERE regexp_matches(trim(r.invoice_no), '^[0-9]+$')
    AND regexp_matches(trim(r.Effective_TimeStamp), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$')),
v AS (SELECT * FROM r WHERE invoice_no IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT a.file_id, a.line_no, a.source_name, a.invoice_no, a.ts,
             (SELECT max(b.ts) FROM v b WHERE b.source_name = a.source_name AND b.invoice_no = a.invoice_no
                AND b.arrived_at < a.arrived_at) AS newer_seen
      FROM v a)
SELECT DISTINCT ON (file_id, line_no) file_id, line_no, source_name, invoice_no, ts AS Effective_TimeStamp, newer_seen,
       floor((epoch_us(newer_seen) - epoch_us(ts)) / 1e6)::BIGINT AS lag_seconds
FROM s WHERE newer_seen > ts
