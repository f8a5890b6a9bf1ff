-- Totals per mall, category and month over the newest live change of every invoice.
WITH w AS (
  SELECT * FROM bronze_feed WHERE _change_type <> 'update_preimage'
  QUALIFY row_number() OVER (PARTITION BY invoice_no
    ORDER BY Effective_TimeStamp DESC NULLS LAST, _commit_version DESC,
             (_change_type = 'delete') ASC, customer_id DESC NULLS LAST, category DESC NULLS LAST,
             quantity DESC NULLS LAST, price DESC NULLS LAST, invoice_date DESC NULLS LAST,
             shopping_mall DESC NULLS LAST) = 1),
s AS (SELECT *, cast(cast(price AS VARCHAR) AS DECIMAL(15,2)) AS p FROM w WHERE _change_type <> 'delete')
SELECT shopping_mall, category, cast(date_trunc('month', invoice_date) AS DATE) AS month, count(*) AS invoices,
       coalesce(sum(quantity), 0)::DOUBLE AS quantity, coalesce(sum(quantity * p), 0)::DOUBLE AS revenue
FROM s GROUP BY ALL
