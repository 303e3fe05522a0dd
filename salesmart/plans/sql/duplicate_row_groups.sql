-- Bronze business rows occurring more than once.
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, CAST(count(*) AS BIGINT) AS copies
FROM invoice_lines GROUP BY invoice, stock_code, description, quantity, invoice_date, price, customer_id, country HAVING count(*) >= 2
