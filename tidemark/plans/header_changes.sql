-- Files whose header differs from the previous file of the same source.
WITH f AS (
  SELECT file_id, source_name, string_split(header, ',') AS cols,
         lag(string_split(header, ',')) OVER (PARTITION BY source_name ORDER BY arrived_at, file_id) AS prev
  FROM source_files)
SELECT file_id, source_name,
       list_sort(list_distinct(list_filter(cols, lambda x: NOT list_contains(prev, x)))) AS added,
       list_sort(list_distinct(list_filter(prev, lambda x: NOT list_contains(cols, x)))) AS omitted,
       list_filter(cols, lambda x: list_contains(prev, x)) <> list_filter(prev, lambda x: list_contains(cols, x)) AS reordered
FROM f WHERE prev IS NOT NULL AND cols <> prev
