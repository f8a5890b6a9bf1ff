-- Keys whose top-ranked change rows include a delete.
WITH top AS (
  SELECT * FROM bronze_feed
  QUALIFY rank() OVER (PARTITION BY invoice_no
                       ORDER BY Effective_TimeStamp DESC NULLS LAST, _commit_version DESC) = 1)
SELECT invoice_no, count(*)::BIGINT AS rank1_rows,
       sum(CASE WHEN _change_type = 'delete' THEN 1 ELSE 0 END)::BIGINT AS deletes
FROM top GROUP BY invoice_no HAVING sum(CASE WHEN _change_type = 'delete' THEN 1 ELSE 0 END) > 0
