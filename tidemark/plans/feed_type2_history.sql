-- Every business-time version per invoice with validity; delete versions close intervals.
WITH r AS (
  SELECT * FROM bronze_feed
  WHERE invoice_no IS NOT NULL AND Effective_TimeStamp IS NOT NULL AND _change_type <> 'update_preimage'
  QUALIFY row_number() OVER (PARTITION BY invoice_no, Effective_TimeStamp
    ORDER BY _commit_version DESC, (_change_type = 'delete') ASC, customer_id DESC NULLS LAST,
             category DESC NULLS LAST, quantity DESC NULLS LAST, price DESC NULLS LAST,
             invoice_date DESC NULLS LAST, shopping_mall DESC NULLS LAST) = 1),
c AS (SELECT *, Effective_TimeStamp AS valid_from,
             lead(Effective_TimeStamp) OVER (PARTITION BY invoice_no ORDER BY Effective_TimeStamp) AS valid_to
      FROM r)
SELECT invoice_no, customer_id, category, quantity, price, invoice_date, shopping_mall, Effective_TimeStamp,
       valid_from, valid_to, valid_to IS NULL AS is_current
FROM c WHERE _change_type <> 'delete'
