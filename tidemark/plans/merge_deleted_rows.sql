-- Silver rows removed by a top-ranked delete with an equal key.
WITH top AS (
  SELECT * FROM bronze_feed
  QUALIFY rank() OVER (PARTITION BY invoice_no
                       ORDER BY Effective_TimeStamp DESC NULLS LAST, _commit_version DESC) = 1)
SELECT s.* FROM silver_current s
WHERE s.invoice_no IN (SELECT invoice_no FROM top WHERE _change_type = 'delete' AND invoice_no IS NOT NULL)
