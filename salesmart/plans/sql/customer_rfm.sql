-- Recency, frequency and monetary value per silver customer.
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
per_customer AS (
    SELECT customer_id, max(invoice_date) AS last_purchase, count(*) AS frequency,
           sum(quantity * price) AS monetary
    FROM silver GROUP BY customer_id
),
rfm AS (
    SELECT customer_id,
           CAST(date_diff('day', CAST(last_purchase AS DATE),
                (SELECT CAST(max(invoice_date) AS DATE) FROM silver)) AS INTEGER) AS recency,
           CAST(frequency AS BIGINT) AS frequency, monetary
    FROM per_customer
)
SELECT * FROM rfm
