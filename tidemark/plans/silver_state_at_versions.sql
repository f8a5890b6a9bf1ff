-- The upsert state after versions 40 and 120.
WITH v(as_of_version) AS (VALUES (40::BIGINT), (120::BIGINT)),
w AS (
  SELECT v.as_of_version, f.* FROM bronze_feed f JOIN v ON f._commit_version <= v.as_of_version
  WHERE f._change_type <> 'update_preimage'
  QUALIFY row_number() OVER (PARTITION BY v.as_of_version, f.invoice_no
    ORDER BY f.Effective_TimeStamp DESC NULLS LAST, f._commit_version DESC,
             (f._change_type = 'delete') ASC, f.customer_id DESC NULLS LAST, f.category DESC NULLS LAST,
             f.quantity DESC NULLS LAST, f.price DESC NULLS LAST, f.invoice_date DESC NULLS LAST,
             f.shopping_mall DESC NULLS LAST) = 1)
SELECT as_of_version, invoice_no, customer_id, category, quantity,
       cast(cast(price AS VARCHAR) AS DECIMAL(15,2)) AS price, invoice_date, shopping_mall, Effective_TimeStamp
FROM w WHERE _change_type <> 'delete'
