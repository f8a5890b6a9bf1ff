-- The 20 invoices with most landed lines, ties by smaller key.
WITH k AS (
  SELECT f.source_name, try_cast(trim(r.invoice_no) AS BIGINT) AS invoice_no
  FROM landed_rows r JOIN source_files f USING (file_id)
  WHERE regexp_matches(trim(r.invoice_no), '^[0-9]+$')),
t AS (SELECT count(*) AS total FROM k WHERE invoice_no IS NOT NULL),
g AS (SELECT invoice_no, count(*)::BIGINT AS lines, count(DISTINCT source_name)::BIGINT AS sources
      FROM k WHERE invoice_no IS NOT NULL GROUP BY invoice_no)
SELECT (row_number() OVER (ORDER BY lines DESC, invoice_no))::INTEGER AS rank, invoice_no, lines, sources,
       lines / (SELECT total FROM t) AS share
FROM g ORDER BY lines DESC, invoice_no LIMIT 20
