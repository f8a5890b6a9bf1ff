-- Per key: the upsert state of the feed against the current silver table.
WITH w AS (
  SELECT * FROM bronze_feed WHERE _change_type <> 'update_preimage'
  QUALIFY row_number() OVER (PARTITION BY invoice_no
    ORDER BY Effective_TimeStamp DESC NULLS LAST, _commit_version DESC,
             (_change_type = 'delete') ASC, customer_id DESC NULLS LAST, category DESC NULLS LAST,
             quantity DESC NULLS LAST, price DESC NULLS LAST, invoice_date DESC NULLS LAST,
             shopping_mall DESC NULLS LAST) = 1),
e AS (SELECT invoice_no, customer_id, category, quantity,
             cast(cast(price AS VARCHAR) AS DECIMAL(15,2)) AS price, invoice_date, shopping_mall, Effective_TimeStamp
      FROM w WHERE _change_type <> 'delete'),
c AS (SELECT invoice_no, count(*) AS copies, max(Effective_TimeStamp) AS current_time,
             max((invoice_no, customer_id, category, quantity, price, invoice_date, shopping_mall,
                  Effective_TimeStamp)) AS r
      FROM silver_current GROUP BY invoice_no)
SELECT coalesce(c.invoice_no, e.invoice_no) AS invoice_no,
       CASE WHEN c.copies IS NULL THEN 'missing' WHEN e.invoice_no IS NULL AND NOT EXISTS (
              SELECT 1 FROM e e2 WHERE e2.invoice_no IS NOT DISTINCT FROM c.invoice_no) THEN 'extra'
            WHEN c.copies >= 2 THEN 'duplicate'
            WHEN e.customer_id IS DISTINCT FROM c.r[2] OR e.category IS DISTINCT FROM c.r[3]
              OR e.quantity IS DISTINCT FROM c.r[4] OR e.price IS DISTINCT FROM c.r[5]
              OR e.invoice_date IS DISTINCT FROM c.r[6] OR e.shopping_mall IS DISTINCT FROM c.r[7]
              OR e.Effective_TimeStamp IS DISTINCT FROM c.r[8] THEN 'stale'
            ELSE 'same' END AS status,
       e.Effective_TimeStamp AS expected_time, c.current_time
FROM c FULL OUTER JOIN e ON c.invoice_no IS NOT DISTINCT FROM e.invoice_no
