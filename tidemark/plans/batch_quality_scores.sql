-- Per source and run: lines without a key, unconvertible text per column, and clean lines.
WITH l AS (
  SELECT f.source_name, f.run_id,
    r.invoice_no IS NULL AS null_key,
    r.invoice_no IS NOT NULL AND try_cast(trim(r.invoice_no) AS BIGINT) IS NULL AS bad_key,
    r.quantity IS NOT NULL AND try_cast(trim(r.quantity) AS DOUBLE) IS NULL AS bad_quantity,
    r.price IS NOT NULL AND try_cast(trim(r.price) AS DECIMAL(15,2)) IS NULL AS bad_price,
    r.invoice_date IS NOT NULL AND (NOT regexp_matches(trim(r.invoice_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         OR try_cast(trim(r.invoice_date) AS DATE) IS NULL) AS bad_date,
    r.Effective_TimeStamp IS NOT NULL AND (NOT regexp_matches(trim(r.Effective_TimeStamp),
         '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$')
         OR try_cast(trim(r.Effective_TimeStamp) AS TIMESTAMP) IS NULL) AS bad_time,
    r.Effective_TimeStamp IS NULL AS null_time
  FROM landed_rows r JOIN source_files f USING (file_id))
SELECT source_name, run_id, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE null_key)::BIGINT AS null_key, count(*) FILTER (WHERE bad_key)::BIGINT AS bad_key,
  count(*) FILTER (WHERE bad_quantity)::BIGINT AS bad_quantity, count(*) FILTER (WHERE bad_price)::BIGINT AS bad_price,
  count(*) FILTER (WHERE bad_date)::BIGINT AS bad_date, count(*) FILTER (WHERE bad_time)::BIGINT AS bad_time,
  count(*) FILTER (WHERE null_time)::BIGINT AS null_time,
  count(*) FILTER (WHERE NOT (null_key OR bad_key OR bad_quantity OR bad_price OR bad_date OR bad_time OR null_time))::BIGINT AS clean
FROM l GROUP BY ALL
