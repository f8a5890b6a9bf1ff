-- Change rows after version 60 whose key's overall winner was applied at or before 60.
WITH w AS (
  SELECT * FROM bronze_feed WHERE _change_type <> 'update_preimage'
  QUALIFY row_number() OVER (PARTITION BY invoice_no
    ORDER BY Effective_TimeStamp DESC NULLS LAST, _commit_version DESC,
             (_change_type = 'delete') ASC, customer_id DESC NULLS LAST, category DESC NULLS LAST,
             quantity DESC NULLS LAST, price DESC NULLS LAST, invoice_date DESC NULLS LAST,
             shopping_mall DESC NULLS LAST) = 1)
SELECT DISTINCT f.invoice_no, f.Effective_TimeStamp, f._commit_version, f._change_type,
       w.Effective_TimeStamp AS winner_time, w._commit_version AS winner_version
FROM bronze_feed f JOIN w ON f.invoice_no IS NOT DISTINCT FROM w.invoice_no
WHERE f._commit_version > 60 AND f._change_type <> 'update_preimage' AND w._commit_version <= 60
