-- Row changes that bring a type-2 history from feed version 60 to the last one.
WITH v AS (SELECT 60 AS version UNION ALL SELECT 9223372036854775807),
r AS (
  SELECT * FROM bronze_feed JOIN v ON _commit_version <= version
  WHERE invoice_no IS NOT NULL AND Effective_TimeStamp IS NOT NULL AND _change_type <> 'update_preimage'
  QUALIFY row_number() OVER (PARTITION BY version, invoice_no, Effective_TimeStamp
    ORDER BY _commit_version DESC, (_change_type = 'delete') ASC, customer_id DESC NULLS LAST,
             category DESC NULLS LAST, quantity DESC NULLS LAST, price DESC NULLS LAST,
             invoice_date DESC NULLS LAST, shopping_mall DESC NULLS LAST) = 1),
c AS (SELECT *, Effective_TimeStamp AS valid_from,
             lead(Effective_TimeStamp) OVER (PARTITION BY version, invoice_no ORDER BY Effective_TimeStamp) AS valid_to
      FROM r),
h AS (SELECT version, invoice_no, customer_id, category, quantity, price, invoice_date, shopping_mall,
             Effective_TimeStamp, valid_from, valid_to, valid_to IS NULL AS is_current
      FROM c WHERE _change_type <> 'delete'),
old AS (SELECT * EXCLUDE (version) FROM h WHERE version = 60),
new AS (SELECT * EXCLUDE (version) FROM h WHERE version > 60)
SELECT CASE WHEN o.invoice_no IS NULL THEN 'insert' ELSE 'update' END AS action, n.*
FROM (SELECT * FROM new EXCEPT SELECT * FROM old) n
LEFT JOIN old o ON o.invoice_no = n.invoice_no AND o.valid_from = n.valid_from
UNION ALL
SELECT 'delete', o.* FROM old o
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.invoice_no = o.invoice_no AND n.valid_from = o.valid_from)
