-- Snapshots of 20 feed versions each, and whether 45 days of retention keep them.
WITH v AS (
  SELECT _commit_version AS version, max(_commit_timestamp) AS date,
         (row_number() OVER (ORDER BY _commit_version) - 1) // 20 AS load
  FROM bronze_feed GROUP BY _commit_version),
s AS (SELECT load, max(version) AS version, max(date) AS published_at FROM v GROUP BY load),
w AS (
  SELECT s.version, f._change_type FROM bronze_feed f JOIN s ON f._commit_version <= s.version
  WHERE f._change_type <> 'update_preimage'
  QUALIFY row_number() OVER (PARTITION BY s.version, f.invoice_no
    ORDER BY f.Effective_TimeStamp DESC NULLS LAST, f._commit_version DESC, (f._change_type = 'delete') ASC) = 1),
n AS (SELECT version, count(*) FILTER (_change_type <> 'delete') AS rows FROM w GROUP BY version)
SELECT s.version, s.published_at, coalesce(n.rows, 0) AS rows,
       CASE WHEN EXISTS (SELECT 1 FROM s AS later WHERE later.version > s.version
         AND later.published_at <= (SELECT max(published_at) FROM s) - INTERVAL 1080 HOURS) THEN 'removed' ELSE 'kept' END AS status
FROM s LEFT JOIN n USING (version)
