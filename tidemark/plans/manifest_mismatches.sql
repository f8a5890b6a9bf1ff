-- Files whose announced row count is missing or differs from the lines landed.
WITH n AS (SELECT file_id, count(*) AS lines FROM landed_rows GROUP BY file_id),
f AS (SELECT f.*, coalesce(n.lines, 0)::BIGINT AS landed FROM source_files f LEFT JOIN n USING (file_id))
SELECT file_id, source_name, file_path, declared_rows, landed AS landed_rows,
       CASE WHEN declared_rows IS NULL THEN 'missing_count' WHEN landed < declared_rows THEN 'short' ELSE 'long' END AS status
FROM f WHERE declared_rows IS NULL OR declared_rows <> landed
