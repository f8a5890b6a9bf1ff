-- Raw invoice texts that convert to the same signed 64-bit key within a source.
WITH k AS (
  SELECT DISTINCT f.source_name, try_cast(trim(r.invoice_no) AS BIGINT) AS invoice_no, r.invoice_no AS raw
  FROM landed_rows r JOIN source_files f USING (file_id)
  WHERE regexp_matches(trim(r.invoice_no), '^[+-]?[0-9]+$'))
SELECT source_name, invoice_no, count(*)::INTEGER AS variants, list_sort(list(raw)) AS raw_values
FROM k WHERE invoice_no IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
