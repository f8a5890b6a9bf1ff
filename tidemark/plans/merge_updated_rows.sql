-- Silver rows overwritten by exactly one matching top-ranked update (no delete).
WITH top AS (
  SELECT * FROM bronze_feed
  QUALIFY rank() OVER (PARTITION BY invoice_no
                       ORDER BY Effective_TimeStamp DESC NULLS LAST, _commit_version DESC) = 1),
mods AS (
  SELECT invoice_no, count(*) AS n, sum(CASE WHEN _change_type = 'delete' THEN 1 ELSE 0 END) AS d
  FROM top WHERE _change_type IN ('delete', 'update_postimage') AND invoice_no IS NOT NULL
  GROUP BY invoice_no)
SELECT u.invoice_no, u.customer_id, u.category, u.quantity,
       cast(cast(u.price AS VARCHAR) AS DECIMAL(15,2)) AS price, u.invoice_date, u.shopping_mall, u.Effective_TimeStamp
FROM silver_current s
JOIN mods m ON s.invoice_no = m.invoice_no AND m.n = 1 AND m.d = 0
JOIN top u ON u.invoice_no = m.invoice_no AND u._change_type = 'update_postimage'
