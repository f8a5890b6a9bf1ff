-- Lines of all files delivered to every distinct registry source folder, in its declared format.
WITH r AS (SELECT DISTINCT source_name, rtrim(source_path, '/') || '/' AS folder, source_extension FROM flow_registry)
SELECT r.source_name, f.file_path, l.invoice_no, l.customer_id, l.category, l.quantity, l.price, l.invoice_date,
       l.shopping_mall, l.payment_method, l.Effective_TimeStamp
FROM r JOIN source_files f ON starts_with(f.file_path, r.folder) AND f.file_format = r.source_extension
JOIN landed_rows l ON l.file_id = f.file_id
