-- Per-key difference of the upsert state between versions 40 and 80.
WITH s AS (
  SELECT v.as_of_version AS v, f.* FROM bronze_feed f
  JOIN (VALUES (40), (80)) v(as_of_version) ON f._commit_version <= v.as_of_version
  WHERE f._change_type <> 'update_preimage'
  QUALIFY row_number() OVER (PARTITION BY v.as_of_version, f.invoice_no
    ORDER BY f.Effective_TimeStamp DESC NULLS LAST, f._commit_version DESC,
             (f._change_type = 'delete') ASC, f.customer_id DESC NULLS LAST, f.category DESC NULLS LAST,
             f.quantity DESC NULLS LAST, f.price DESC NULLS LAST, f.invoice_date DESC NULLS LAST,
             f.shopping_mall DESC NULLS LAST) = 1),
live AS (SELECT v, invoice_no, customer_id, category, quantity,
                cast(cast(price AS VARCHAR) AS DECIMAL(15,2)) AS price, invoice_date, shopping_mall,
                Effective_TimeStamp FROM s WHERE _change_type <> 'delete'),
a AS (SELECT * FROM live WHERE v = 40), b AS (SELECT * FROM live WHERE v = 80)
SELECT coalesce(b.invoice_no, a.invoice_no) AS invoice_no,
       CASE WHEN a.v IS NULL THEN 'added' WHEN b.v IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.Effective_TimeStamp, b.price
FROM a FULL OUTER JOIN b ON a.invoice_no IS NOT DISTINCT FROM b.invoice_no
WHERE a.v IS NULL OR b.v IS NULL
   OR a.customer_id IS DISTINCT FROM b.customer_id OR a.category IS DISTINCT FROM b.category
   OR a.quantity IS DISTINCT FROM b.quantity OR a.price IS DISTINCT FROM b.price
   OR a.invoice_date IS DISTINCT FROM b.invoice_date OR a.shopping_mall IS DISTINCT FROM b.shopping_mall
   OR a.Effective_TimeStamp IS DISTINCT FROM b.Effective_TimeStamp
