-- Keys held two or more times in silver, with their distinct row versions.
SELECT invoice_no, count(*)::BIGINT AS copies,
       count(DISTINCT (customer_id, category, quantity, price, invoice_date, shopping_mall,
                       Effective_TimeStamp))::BIGINT AS distinct_rows
FROM silver_current GROUP BY invoice_no HAVING count(*) >= 2
