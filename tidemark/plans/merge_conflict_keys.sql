-- Silver keys that two or more top-ranked delete or update changes would modify.
WITH top AS (
  SELECT * FROM bronze_feed
  QUALIFY rank() OVER (PARTITION BY invoice_no
                       ORDER BY Effective_TimeStamp DESC NULLS LAST, _commit_version DESC) = 1),
mods AS (
  SELECT invoice_no, count(*)::BIGINT AS modifying_changes,
         list_sort(list_distinct(list(_change_type))) AS change_types
  FROM top WHERE _change_type IN ('delete', 'update_postimage') AND invoice_no IS NOT NULL
  GROUP BY invoice_no HAVING count(*) >= 2),
t AS (SELECT invoice_no, count(*)::BIGINT AS target_rows FROM silver_current
      WHERE invoice_no IS NOT NULL GROUP BY invoice_no)
SELECT m.invoice_no, t.target_rows, m.modifying_changes, m.change_types
FROM mods m JOIN t ON m.invoice_no = t.invoice_no
