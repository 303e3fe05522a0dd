-- Lines, invoices, active days and first and last purchase per customer.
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
)
SELECT customer_id, CAST(count(*) AS BIGINT) AS lines, count(DISTINCT invoice) AS invoices,
       CAST(count(*) AS DOUBLE) / count(DISTINCT invoice) AS lines_per_invoice,
       count(DISTINCT CAST(invoice_date AS DATE)) AS active_days,
       min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       CAST(date_diff('day', CAST(min(invoice_date) AS DATE), CAST(max(invoice_date) AS DATE)) AS INTEGER) AS tenure_days
FROM silver GROUP BY customer_id
