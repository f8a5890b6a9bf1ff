-- Row changes of the upserted table from each feed version to the next.
WITH v AS (SELECT DISTINCT _commit_version AS version FROM bronze_feed),
w AS (
  SELECT v.version, f.* FROM bronze_feed f JOIN v ON f._commit_version <= v.version
  WHERE f._change_type <> 'update_preimage'
  QUALIFY row_number() OVER (PARTITION BY v.version, f.invoice_no
    ORDER BY f.Effective_TimeStamp DESC NULLS LAST, f._commit_version DESC,
             (f._change_type = 'delete') ASC, f.customer_id DESC NULLS LAST, f.category DESC NULLS LAST,
             f.quantity DESC NULLS LAST, f.price DESC NULLS LAST, f.invoice_date DESC NULLS LAST,
             f.shopping_mall DESC NULLS LAST) = 1),
-- Once a key has a winner it has one at every later version, so the row before is the state before.
s AS (
  SELECT version, invoice_no, CASE WHEN _change_type <> 'delete' THEN {
    'customer_id': customer_id, 'category': category, 'quantity': quantity,
    'price': cast(cast(price AS VARCHAR) AS DECIMAL(15,2)), 'invoice_date': invoice_date,
    'shopping_mall': shopping_mall, 'Effective_TimeStamp': Effective_TimeStamp} END AS new
  FROM w),
c AS (SELECT *, lag(new) OVER (PARTITION BY invoice_no ORDER BY version) AS old FROM s),
d AS (
  SELECT invoice_no, old AS r, CASE WHEN new IS NULL THEN 'delete' ELSE 'update_preimage' END AS kind, version
  FROM c WHERE old IS NOT NULL AND new IS DISTINCT FROM old
  UNION ALL
  SELECT invoice_no, new, CASE WHEN old IS NULL THEN 'insert' ELSE 'update_postimage' END, version
  FROM c WHERE new IS NOT NULL AND new IS DISTINCT FROM old)
SELECT invoice_no, r.customer_id, r.category, r.quantity, r.price, r.invoice_date, r.shopping_mall,
       r.Effective_TimeStamp, kind AS _change_type, version AS _commit_version
FROM d
