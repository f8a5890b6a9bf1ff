-- Per source and header column: values, empties, distinct values and longest value.
WITH l AS (
  SELECT f.source_name, string_split(f.header, ',') AS cols, u.column_name, u.value
  FROM landed_rows r JOIN source_files f USING (file_id),
  LATERAL (SELECT * FROM (VALUES ('invoice_no', r.invoice_no), ('customer_id', r.customer_id),
      ('category', r.category), ('quantity', r.quantity), ('price', r.price), ('invoice_date', r.invoice_date),
      ('shopping_mall', r.shopping_mall), ('payment_method', r.payment_method),
      ('Effective_TimeStamp', r.Effective_TimeStamp)) v(column_name, value)) u),
p AS (SELECT source_name, column_name, count(value) AS n_values, count(*) FILTER (WHERE value IS NULL) AS empties,
             count(DISTINCT value) AS distinct_values, max(length(value)) AS max_chars
      FROM l WHERE list_contains(cols, column_name) GROUP BY ALL),
h AS (SELECT DISTINCT source_name, unnest(string_split(header, ',')) AS column_name FROM source_files)
SELECT h.source_name, h.column_name, coalesce(p.n_values, 0)::BIGINT AS "values",
       coalesce(p.empties, 0)::BIGINT AS empties, coalesce(p.distinct_values, 0)::BIGINT AS distinct_values,
       p.max_chars::INTEGER AS max_chars
FROM h LEFT JOIN p USING (source_name, column_name)
