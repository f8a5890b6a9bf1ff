-- Per source and header column: the narrowest type every non-NULL landed value fits.
WITH l AS (
  SELECT f.source_name, string_split(f.header, ',') AS cols, u.column_name, u.value
  FROM landed_rows r JOIN source_files f USING (file_id),
  LATERAL (SELECT * FROM (VALUES ('invoice_no', r.invoice_no), ('customer_id', r.customer_id),
      ('category', r.category), ('quantity', r.quantity), ('price', r.price), ('invoice_date', r.invoice_date),
      ('shopping_mall', r.shopping_mall), ('payment_method', r.payment_method),
      ('Effective_TimeStamp', r.Effective_TimeStamp)) v(column_name, value)) u),
v AS (
  SELECT source_name, column_name, value,
    regexp_matches(value, '^[+-]?[0-9]+$') AND try_cast(value AS INTEGER) IS NOT NULL AS is_int,
    regexp_matches(value, '^[+-]?[0-9]+$') AND try_cast(value AS BIGINT) IS NOT NULL AS is_bigint,
    regexp_matches(value, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND try_cast(value AS DOUBLE) IS NOT NULL AS is_double_text,
    regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_cast(value AS DATE) IS NOT NULL AS is_date,
    regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$')
      AND try_cast(value AS TIMESTAMP) IS NOT NULL AS is_ts_text,
    lower(value) IN ('true', 'false') AS is_bool
  FROM (SELECT DISTINCT source_name, column_name, value FROM l WHERE value IS NOT NULL AND list_contains(cols, column_name))),
a AS (
  SELECT source_name, column_name, bool_and(is_int) AS i, bool_and(is_bigint) AS b,
         bool_and(is_bigint OR is_double_text) AS d, bool_and(is_date) AS dt,
         bool_and(is_date OR is_ts_text) AS ts, bool_and(is_bool) AS bo
  FROM v GROUP BY ALL),
h AS (SELECT DISTINCT source_name, unnest(string_split(header, ',')) AS column_name FROM source_files)
SELECT h.source_name, h.column_name,
       CASE WHEN a.i THEN 'int' WHEN a.b THEN 'bigint' WHEN a.d THEN 'double' WHEN a.dt THEN 'date'
            WHEN a.ts THEN 'timestamp' WHEN a.bo THEN 'boolean' ELSE 'string' END AS inferred_type
FROM h LEFT JOIN a USING (source_name, column_name)
