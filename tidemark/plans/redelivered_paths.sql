-- Deliveries of a path already delivered for the same source.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY source_name, file_path ORDER BY arrived_at, file_id) AS delivery,
         first_value(file_id) OVER (PARTITION BY source_name, file_path ORDER BY arrived_at, file_id) AS first_file_id
  FROM source_files)
SELECT file_id, source_name, file_path, first_file_id, (delivery - 1)::INTEGER AS deliveries_before
FROM f WHERE delivery > 1
