-- Top-ranked insert changes per invoice, ties kept, as curated rows.
WITH top AS (
  SELECT * FROM bronze_feed
  QUALIFY rank() OVER (PARTITION BY invoice_no
                       ORDER BY Effective_TimeStamp DESC NULLS LAST, _commit_version DESC) = 1)
SELECT invoice_no, customer_id, category, quantity,
       cast(cast(price AS VARCHAR) AS DECIMAL(15,2)) AS price, invoice_date, shopping_mall, Effective_TimeStamp
FROM top WHERE _change_type = 'insert'
