-- Files, lines, bytes and redeliveries per source and arrival day.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY source_name, file_path ORDER BY arrived_at, file_id) AS delivery
  FROM source_files),
n AS (SELECT file_id, count(*) AS lines FROM landed_rows GROUP BY file_id)
SELECT source_name, CAST(arrived_at AS DATE) AS day, count(*)::BIGINT AS files,
       coalesce(sum(n.lines), 0)::BIGINT AS lines, sum(file_bytes)::BIGINT AS bytes,
       count(*) FILTER (WHERE delivery > 1)::BIGINT AS redelivered
FROM f LEFT JOIN n USING (file_id) GROUP BY ALL
