-- Registry after submitting every record twice: the first record per silver table wins.
WITH s AS (SELECT *, row_number() OVER () AS file_row_number FROM flow_registry)
SELECT source_name, lower(silver_target_schema || '.' || silver_target_table) AS silver_table, initial_load,
       primary_keys,
       '/lake/raw/' || lower(raw_target_schema) || '/' || lower(raw_target_table) AS raw_destination_path,
       '/lake/silver/' || lower(silver_target_schema) || '/' || lower(silver_target_table) AS silver_destination_path
FROM s
QUALIFY row_number() OVER (PARTITION BY lower(silver_target_schema || '.' || silver_target_table)
                           ORDER BY file_row_number) = 1
