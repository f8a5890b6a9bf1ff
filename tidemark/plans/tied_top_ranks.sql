-- Keys whose top rank holds two or more change rows.
WITH top AS (
  SELECT * FROM bronze_feed
  QUALIFY rank() OVER (PARTITION BY invoice_no
                       ORDER BY Effective_TimeStamp DESC NULLS LAST, _commit_version DESC) = 1)
SELECT invoice_no, count(*)::BIGINT AS tied_rows, max(Effective_TimeStamp) AS Effective_TimeStamp,
       max(_commit_version) AS _commit_version, list_sort(list_distinct(list(_change_type))) AS change_types
FROM top GROUP BY invoice_no HAVING count(*) >= 2
