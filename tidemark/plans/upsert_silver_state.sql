-- The newest live change per invoice; keys whose winner is a delete are absent.
WITH w AS (
  SELECT * FROM bronze_feed WHERE _change_type <> 'update_preimage'
  QUALIFY row_number() OVER (PARTITION BY invoice_no
    ORDER BY Effective_TimeStamp DESC NULLS LAST, _commit_version DESC,
             (_change_type = 'delete') ASC, customer_id DESC NULLS LAST, category DESC NULLS LAST,
             quantity DESC NULLS LAST, price DESC NULLS LAST, invoice_date DESC NULLS LAST,
             shopping_mall DESC NULLS LAST) = 1)
SELECT invoice_no, customer_id, category, quantity,
       cast(cast(price AS VARCHAR) AS DECIMAL(15,2)) AS price, invoice_date, shopping_mall, Effective_TimeStamp
FROM w WHERE _change_type <> 'delete'
