-- Row counts of every table a full refresh writes.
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
),
customers AS (
    SELECT customer_id AS CustomerID, recency AS Recency, frequency AS Frequency, monetary AS Monetary,
           CASE WHEN coalesce(stddev_samp(recency) OVER (), 0) = 0 THEN 0.0
                ELSE (recency - avg(recency) OVER ()) / stddev_samp(recency) OVER () END AS Recency_Scaled,
           CASE WHEN coalesce(stddev_samp(frequency) OVER (), 0) = 0 THEN 0.0
                ELSE (frequency - avg(frequency) OVER ()) / stddev_samp(frequency) OVER () END AS Frequency_Scaled,
           CASE WHEN coalesce(stddev_samp(monetary) OVER (), 0) = 0 THEN 0.0
                ELSE (monetary - avg(monetary) OVER ()) / stddev_samp(monetary) OVER () END AS Monetary_Scaled
    FROM rfm
),
business AS (
    SELECT invoice_date AS InvoiceDate, country AS Country,
           sum(quantity * price) AS Revenue,
           CAST(sum(quantity) AS BIGINT) AS SalesVolume,
           count(DISTINCT invoice) AS OrderCount,
           count(DISTINCT customer_id) AS CustomerCount,
           CAST(year(invoice_date) AS INTEGER) AS Year,
           CAST(quarter(invoice_date) AS INTEGER) AS Quarter,
           CAST(month(invoice_date) AS INTEGER) AS Month,
           CAST(dayofweek(invoice_date) + 1 AS INTEGER) AS DayOfWeek,
           sum(quantity * price) / count(DISTINCT invoice) AS AOV
    FROM silver GROUP BY invoice_date, country
),
ranked_descriptions AS (
    SELECT stock_code, description,
           row_number() OVER (PARTITION BY stock_code
                              ORDER BY description IS NULL, length(description) DESC, description) AS rn
    FROM silver
),
products AS (
    SELECT stock_code AS StockCode, description AS Description FROM ranked_descriptions WHERE rn = 1
)
SELECT 'silver' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM silver
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'business', count(*) FROM business
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'segments', count(*) FROM customers
UNION ALL SELECT 'audit_silver', 4
UNION ALL SELECT 'audit_gold', 3 + 7 + 11 + 2 + 3 + 1
