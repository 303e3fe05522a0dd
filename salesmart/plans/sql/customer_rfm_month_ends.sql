-- Each customer's RFM at every month end from the first to the last month of silver.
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
bounds AS (SELECT date_trunc('month', min(invoice_date)) AS lo, date_trunc('month', max(invoice_date)) AS hi FROM silver),
months AS (SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
           FROM generate_series((SELECT lo FROM bounds), (SELECT hi FROM bounds), INTERVAL 1 MONTH) AS g(m))
SELECT month_end, customer_id,
       CAST(date_diff('day', CAST(max(invoice_date) AS DATE), month_end) AS INTEGER) AS recency,
       CAST(count(*) AS BIGINT) AS frequency, sum(quantity * price) AS monetary
FROM months JOIN silver ON silver.invoice_date IS NOT NULL AND CAST(silver.invoice_date AS DATE) <= month_end
GROUP BY month_end, customer_id
