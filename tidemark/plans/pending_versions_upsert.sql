-- Silver after applying versions above 60: touched keys re-ranked over all versions.
WITH pending AS (SELECT DISTINCT invoice_no FROM bronze_feed WHERE _commit_version > 60),
w AS (
  SELECT * FROM bronze_feed f
  WHERE _change_type <> 'update_preimage'
    AND EXISTS (SELECT 1 FROM pending p WHERE p.invoice_no IS NOT DISTINCT FROM f.invoice_no)
  QUALIFY row_number() OVER (PARTITION BY invoice_no
    ORDER BY Effective_TimeStamp DESC NULLS LAST, _commit_version DESC,
             (_change_type = 'delete') ASC, customer_id DESC NULLS LAST, category DESC NULLS LAST,
             quantity DESC NULLS LAST, price DESC NULLS LAST, invoice_date DESC NULLS LAST,
             shopping_mall DESC NULLS LAST) = 1)
SELECT s.* FROM silver_current s
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.invoice_no IS NOT DISTINCT FROM s.invoice_no)
UNION ALL
SELECT invoice_no, customer_id, category, quantity,
       cast(cast(price AS VARCHAR) AS DECIMAL(15,2)), invoice_date, shopping_mall, Effective_TimeStamp
FROM w WHERE _change_type <> 'delete'
