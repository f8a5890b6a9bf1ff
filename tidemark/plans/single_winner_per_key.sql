-- One winning change per invoice under the total upsert order, preimages excluded.
SELECT * FROM bronze_feed WHERE _change_type <> 'update_preimage'
QUALIFY row_number() OVER (PARTITION BY invoice_no
  ORDER BY Effective_TimeStamp DESC NULLS LAST, _commit_version DESC,
           (_change_type = 'delete') ASC, customer_id DESC NULLS LAST, category DESC NULLS LAST,
           quantity DESC NULLS LAST, price DESC NULLS LAST, invoice_date DESC NULLS LAST,
           shopping_mall DESC NULLS LAST) = 1
