-- The feed with one winning row per invoice in place of all rows up to version 60.
WITH w AS (
  SELECT * FROM bronze_feed WHERE _change_type <> 'update_preimage' AND _commit_version <= 60
  QUALIFY row_number() OVER (PARTITION BY invoice_no
    ORDER BY Effective_TimeStamp DESC NULLS LAST, _commit_version DESC,
             (_change_type = 'delete') ASC, customer_id DESC NULLS LAST, category DESC NULLS LAST,
             quantity DESC NULLS LAST, price DESC NULLS LAST, invoice_date DESC NULLS LAST,
             shopping_mall DESC NULLS LAST, _change_type DESC, _commit_timestamp DESC) = 1)
SELECT * FROM w UNION ALL SELECT * FROM bronze_feed WHERE _commit_version > 60
