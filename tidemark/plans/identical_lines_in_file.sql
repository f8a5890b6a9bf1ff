-- Groups of identical lines inside one file.
SELECT file_id, invoice_no, Effective_TimeStamp, count(*)::BIGINT AS copies, min(line_no) AS first_line
FROM landed_rows
GROUP BY file_id, invoice_no, customer_id, category, quantity, price, invoice_date, shopping_mall,
         payment_method, Effective_TimeStamp
HAVING count(*) >= 2
