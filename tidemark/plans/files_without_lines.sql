-- Files with a header and no data line.
SELECT file_id, run_id, source_name, file_path, header FROM source_files f
WHERE NOT EXISTS (SELECT 1 FROM landed_rows r WHERE r.file_id = f.file_id)
