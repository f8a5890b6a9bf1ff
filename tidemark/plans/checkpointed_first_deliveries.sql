-- Lines of the first delivery of every path in each checkpointed flow's folder.
WITH r AS (SELECT DISTINCT source_name, rtrim(source_path, '/') || '/' AS folder, source_extension
           FROM flow_registry WHERE lower(trim(checkpoint_path)) <> 'none'),
f AS (
  SELECT f.*, r.source_name AS flow_source FROM source_files f
  JOIN r ON starts_with(f.file_path, r.folder) AND f.file_format = r.source_extension
  QUALIFY row_number() OVER (PARTITION BY r.source_name, f.file_path ORDER BY f.arrived_at, f.file_id) = 1)
SELECT f.flow_source AS source_name, f.file_path, l.line_no, l.invoice_no, l.customer_id, l.category, l.quantity,
       l.price, l.invoice_date, l.shopping_mall, l.payment_method, l.Effective_TimeStamp
FROM f JOIN landed_rows l ON l.file_id = f.file_id
