-- Per change key: change rows, target rows with an equal (non-NULL) key, matched.
WITH c AS (SELECT invoice_no, count(*)::BIGINT AS change_rows FROM bronze_feed GROUP BY invoice_no),
     t AS (SELECT invoice_no, count(*)::BIGINT AS target_rows FROM silver_current
           WHERE invoice_no IS NOT NULL GROUP BY invoice_no)
SELECT c.invoice_no, c.change_rows, coalesce(t.target_rows, 0)::BIGINT AS target_rows,
       coalesce(t.target_rows, 0) > 0 AS matched
FROM c LEFT JOIN t ON c.invoice_no = t.invoice_no
