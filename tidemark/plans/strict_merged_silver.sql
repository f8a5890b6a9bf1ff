-- Silver after the three-clause merge of top-ranked changes (no conflicting keys).
WITH top AS (
  SELECT * FROM bronze_feed
  QUALIFY rank() OVER (PARTITION BY invoice_no
                       ORDER BY Effective_TimeStamp DESC NULLS LAST, _commit_version DESC) = 1),
mods AS (
  SELECT invoice_no, count(*) AS n, sum(CASE WHEN _change_type = 'delete' THEN 1 ELSE 0 END) AS d
  FROM top WHERE _change_type IN ('delete', 'update_postimage') AND invoice_no IS NOT NULL
  GROUP BY invoice_no),
upd AS (SELECT * FROM top WHERE _change_type = 'update_postimage')
SELECT CASE WHEN m.n IS NULL THEN s.invoice_no ELSE u.invoice_no END AS invoice_no,
       CASE WHEN m.n IS NULL THEN s.customer_id ELSE u.customer_id END AS customer_id,
       CASE WHEN m.n IS NULL THEN s.category ELSE u.category END AS category,
       CASE WHEN m.n IS NULL THEN s.quantity ELSE u.quantity END AS quantity,
       CASE WHEN m.n IS NULL THEN s.price ELSE cast(cast(u.price AS VARCHAR) AS DECIMAL(15,2)) END AS price,
       CASE WHEN m.n IS NULL THEN s.invoice_date ELSE u.invoice_date END AS invoice_date,
       CASE WHEN m.n IS NULL THEN s.shopping_mall ELSE u.shopping_mall END AS shopping_mall,
       CASE WHEN m.n IS NULL THEN s.Effective_TimeStamp ELSE u.Effective_TimeStamp END AS Effective_TimeStamp
FROM silver_current s
LEFT JOIN mods m ON s.invoice_no = m.invoice_no
LEFT JOIN upd u ON m.n = 1 AND m.d = 0 AND u.invoice_no = m.invoice_no
WHERE m.n IS NULL OR (m.n = 1 AND m.d = 0)
UNION ALL
SELECT invoice_no, customer_id, category, quantity,
       cast(cast(price AS VARCHAR) AS DECIMAL(15,2)), invoice_date, shopping_mall, Effective_TimeStamp
FROM top t WHERE _change_type = 'insert'
  AND NOT EXISTS (SELECT 1 FROM silver_current s WHERE s.invoice_no = t.invoice_no)
