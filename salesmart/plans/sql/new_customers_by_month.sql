-- Customers by the month of their first dated purchase, with their total revenue.
WITH dedup AS (
    SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
    FROM invoice_lines
),
prepared AS (
    SELECT invoice, stock_code, trim(description, ' ') AS description, quantity,
           CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS invoice_date,
           price, customer_id, country
    FROM dedup
    WHERE customer_id IS NOT NULL AND NOT isnan(customer_id) AND invoice IS NOT NULL
),
silver AS (
    SELECT * FROM prepared WHERE quantity > 0
),
firsts AS (SELECT customer_id, min(invoice_date) AS first_purchase, sum(quantity * price) AS revenue FROM silver GROUP BY customer_id)
SELECT CAST(year(first_purchase) AS INTEGER) AS year, CAST(month(first_purchase) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS new_customers, sum(revenue) AS their_revenue
FROM firsts WHERE first_purchase IS NOT NULL GROUP BY ALL
